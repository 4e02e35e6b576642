"""Mixing sources to target weights, by thresholds on a hash of each document.

Documents below their source's threshold are taken once more than those above it. The threshold comes from
histograms of words by source and hash range. Each level splits only the range in which a source's budget ends,
so nothing is sorted and no source passes through one task. All of it is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.llm.scratch import Scratch

LEVEL_BITS, LEVELS = 10, 4
_HASH_BITS = LEVEL_BITS * LEVELS


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Give the distinct values of `source`, by code point and null last, the weights in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1  # one row for each source
    return sources.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (place % len(weights) + 1).cast("int")))


def share_targets(sources: DataFrame, budget: float, most: float) -> DataFrame:
    """Add `target`: the budget shared by weight, no source above `most` times its words.

    sources has source, words and weight, one row each. What a source can't take goes to the others by weight,
    until none is above its limit. Each pass reads two sums.
    """
    rate = 0.0
    while True:
        full = F.col("weight") * rate >= most * F.col("words")
        taken, open_weight = sources.agg(F.sum(F.when(full, most * F.col("words"))), F.sum(F.when(~full, F.col("weight")))).first()
        new = (budget - (taken or 0.0)) / open_weight if open_weight else rate
        if new <= rate * (1 + 1e-12):
            return sources.withColumn("target", F.least(most * F.col("words"), F.col("weight") * rate))
        rate = new


def thresholds(measured: DataFrame, sources: DataFrame, scratch: Scratch) -> DataFrame:
    """Add to sources (source, words, target) how often each document is taken at least (`copies`), and the hash
    below which it is taken once more (`below`)."""
    whole = F.when(F.col("words") > 0, F.floor(F.col("target") / F.col("words") + 1e-12)).otherwise(0).cast("int")
    state = sources.withColumn("copies", whole).withColumn("left", F.greatest(F.lit(0.0), F.col("target") - F.col("copies") * F.col("words"))).withColumn("below", F.lit(0).cast("long"))
    state = scratch.save(state)
    for level in range(1, LEVELS + 1):
        width = 1 << (_HASH_BITS - level * LEVEL_BITS)
        ranges = state.select(F.col("source").alias("of"), "below", "left")
        inside = (F.col("hash") >= F.col("below")) & (F.col("hash") < F.col("below") + (width << LEVEL_BITS))
        sums = (
            measured.join(ranges, F.col("source").eqNullSafe(F.col("of")) & inside)
            .groupBy("of", (F.floor(F.col("hash") / width) * width).alias("range"))
            .agg(F.sum("size").alias("size"), F.first("left").alias("left"))
        )
        up_to = F.sum("size").over(Window.partitionBy("of").orderBy("range"))
        # The last level takes the range in which the budget ends if that comes nearer to it.
        slack = F.col("size") / 2 if level == LEVELS else F.lit(0.0)
        fits = sums.withColumn("up_to", up_to).where(F.col("up_to") <= F.col("left") + slack)
        gone = fits.groupBy("of").agg(F.max("range").alias("range"), F.max("up_to").alias("up_to"))
        # Ranges without documents belong to the taken part as well.
        after = F.coalesce(F.col("range") + width, F.col("below"))
        state = scratch.save(
            state.join(gone, F.col("source").eqNullSafe(F.col("of")), "left")
            .withColumn("below", after)
            .withColumn("left", F.col("left") - F.coalesce("up_to", F.lit(0)))
            .select(*state.columns)
        )
        if level < LEVELS:
            following = measured.join(state.select(F.col("source").alias("of"), "below"), F.col("source").eqNullSafe(F.col("of")) & (F.col("hash") >= F.col("below")))
            first = following.groupBy("of").agg((F.floor(F.min("hash") / width) * width).alias("next"))
            state = scratch.save(state.join(first, F.col("source").eqNullSafe(F.col("of")), "left").withColumn("below", F.coalesce("next", "below")).select(*state.columns))
    return state


def mix(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Decide how often a mixture takes each document.

    docs has doc_id, text and source; other columns are not read. Sizes are words. The sources' weights are
    `weights` in turn, by code point, null last. Together they get `share` times all words, each at most
    `most` times its own. Returns for each row doc_id, source, size, source_size, target (its source's) and
    copies: 0 or more, `most` rounded up at most. The choice depends on doc_id and text alone, so reruns agree
    and equal rows go together. A null text has no words. A source without words has the target 0. An
    empty table gives no rows.
    """
    scratch = Scratch(docs.sparkSession)
    hashed = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - _HASH_BITS)
    measured = scratch.save(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), hashed.alias("hash")))
    sources = scratch.save(cycled_weights(measured.groupBy("source").agg(F.sum("size").alias("words")), weights))
    total = sources.agg(F.sum("words")).first()[0] or 0
    limits = thresholds(measured, share_targets(sources, share * total, most), scratch)
    limits = limits.select(F.col("source").alias("of"), F.col("words").alias("source_size"), "target", F.col("copies").alias("least"), "below")
    copies = F.col("least") + F.when(F.col("hash") < F.col("below"), 1).otherwise(0)
    return measured.join(limits, F.col("source").eqNullSafe(F.col("of"))).select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"))


def take_mixture(docs: DataFrame, **settings) -> DataFrame:
    """The rows of docs as often as `mix` takes them, with their own columns.

    Rows without a doc_id have no decision of their own and stay once.
    """
    decided = mix(docs, **settings).where("doc_id IS NOT NULL").select("doc_id", "copies").dropDuplicates(["doc_id"])
    rows = docs.select(F.struct("*").alias("row"))  # its columns can have any names
    times = F.array_repeat(F.lit(0), F.coalesce("copies", F.lit(1)))
    return rows.join(decided, F.col("row.doc_id") == F.col("doc_id"), "left").select("row", F.explode(times)).select("row.*")
