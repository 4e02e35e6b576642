"""Connected components of a graph given as a table of links, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """(id, component_id) for every id in links; component_id is the smallest id that links reach.

    links has two long columns a and b; direction, repeats and links of an id to itself don't matter.
    Null ends link nothing. No links give no rows.

    Each pass joins every vertex to that of its neighbours (or itself) whose hash is least, and goes on
    with the links between the joined vertices. The vertices left shrink by a constant factor on average,
    and stars vanish in two passes. A vertex with many links is aggregated before the shuffle.
    """
    links = scratch.save(links.where("a <> b").select("a", "b").distinct())
    labels: DataFrame | None = None
    while not links.isEmpty():
        ends = links.union(links.select("b", "a"))
        least = F.least(F.min(F.struct(F.xxhash64("b").alias("h"), F.col("b").alias("v"))), F.struct(F.xxhash64("a").alias("h"), F.col("a").alias("v")))
        joined = scratch.save(ends.groupBy("a").agg(least.alias("to")).select(F.col("a").alias("from"), "to.v"))
        left, right = joined.toDF("a", "to_a"), joined.toDF("b", "to_b")
        links = scratch.save(links.join(left, "a").join(right, "b").where("to_a <> to_b").select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct())
        if labels is None:
            labels = joined.toDF("id", "label")
        else:
            labels = labels.join(joined.toDF("label", "next"), "label", "left").select("id", F.coalesce("next", "label").alias("label"))
    if labels is None:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
    labels = scratch.save(labels)
    smallest = scratch.save(labels.groupBy("label").agg(F.min("id").alias("component_id")))
    return labels.join(smallest, "label").select("id", "component_id")
