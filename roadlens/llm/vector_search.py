"""Exact nearest vectors by inner product, with a pivot-distance index.

Vectors get one more component that makes them all equally long. Then the greatest inner product is the least
distance, and distances obey the triangle inequality. Each vector belongs to its nearest pivot, and by its distance
to that pivot to a ring around it. A query first searches the ring in which it would lie itself; the distance of the
last of its k best there bounds its search. From then on it visits only rings that the bound reaches:
a ring whose vectors are between `low` and `high` from the pivot has none nearer to the query than
max(d - high, low - d), where d is the query's distance to the pivot.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.llm.scratch import Scratch
from roadlens.llm.vectors import longest, padded, usable

PIVOTS, RINGS = 16, 24
#: Vectors, and queries, that are compared in one task at a time.
BLOCK_ROWS = 1024
_FOUND = "query_id long, vec_id long, score double"


def _matrix(column: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(-1, size)


def _distances(vectors: np.ndarray, extra: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """From vectors with their additional component to pivots, which have theirs last."""
    square = (vectors**2).sum(axis=1) + extra**2
    both = vectors @ pivots[:, :-1].T + extra[:, None] * pivots[None, :, -1]
    return np.sqrt(np.maximum(square[:, None] + (pivots**2).sum(axis=1)[None, :] - 2 * both, 0))


def _best(k: int, size: int):
    """Compare a block of queries with a block of vectors: each query's k best, ties to the smaller id."""

    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        out: tuple[list, list, list] = ([], [], [])
        if queries.num_rows and vectors.num_rows:
            ids, names = vectors.column("vec_id").to_numpy(), queries.column("query_id").to_numpy()
            scores = _matrix(queries.column("vector"), size) @ _matrix(vectors.column("vector"), size).T
            scores[names[:, None] == ids[None, :]] = -np.inf
            for name, row in zip(names, scores):
                least = np.partition(row, len(row) - k)[len(row) - k] if len(row) > k else -np.inf
                near = np.flatnonzero((row >= least) & (row > -np.inf))
                near = near[np.lexsort((ids[near], -row[near]))][:k]
                for column, values in zip(out, (np.full(len(near), name), ids[near], row[near])):
                    column.append(values)
        merged = [np.concatenate(x) if x else np.zeros(0, t) for x, t in zip(out, (np.int64, np.int64, np.float64))]
        return pa.table({"query_id": merged[0], "vec_id": merged[1], "score": merged[2]})

    return run


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """Each query's k vectors with the greatest inner product: query_id, rank (from 1), vec_id, score.

    Both tables have vec_id (long) and vector (array of double). A query doesn't find its own vec_id. Ties go to
    the smaller vec_id. Vectors that are null or empty or hold a null or a non-finite component take no part,
    nor do rows without an id; shorter vectors count as if zeros followed. Rows that repeat an id are taken to
    repeat its vector and are found each. Empty tables give no rows. Scores are exact for whole numbers up to
    2**53.
    """
    scratch = Scratch(vectors.sparkSession)
    data, asked = (t.select("vec_id", "vector").where(usable(F.col("vector")) & F.col("vec_id").isNotNull()) for t in (vectors, queries))
    size = max(longest(data), longest(asked), 1)
    data, asked = (t.withColumn("vector", padded(F.col("vector"), size)) for t in (data, asked))
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    reach = float(data.agg(F.max(square)).first()[0] or 0.0)  # the square of all data vectors' common length
    sample = data.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()
    points = np.array([x.vector for x in sample], dtype=float).reshape(-1, size)
    pivots = np.hstack([points, np.sqrt(np.maximum(reach - (points**2).sum(axis=1, keepdims=True), 0))])
    if not len(pivots):
        pivots = np.zeros((1, size + 1))
    width = max(2 * np.sqrt(reach) / RINGS, 1e-9)  # two vectors are at most twice their length apart

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = _matrix(batch.column(1), size)
            away = _distances(own, np.sqrt(np.maximum(reach - (own**2).sum(axis=1), 0)), pivots)
            cell = away.argmin(axis=1)
            far = away[np.arange(len(own)), cell]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(cell * 1000 + (far / width).astype(np.int64)), pa.array(far)], names=["vec_id", "vector", "ring", "away"])

    placed = scratch.save(data.mapInArrow(place, "vec_id long, vector array<double>, ring long, away double"))
    rings = scratch.save(placed.groupBy("ring").agg(F.min("away").alias("low"), F.max("away").alias("high"), F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("parts")))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = _matrix(batch.column(1), size)
            away = pa.array(list(_distances(own, np.zeros(len(own)), pivots)), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), away], names=["query_id", "vector", "away"])

    count = asked.count()
    # Queries are dealt into blocks, and each ring's vectors into parts, so no pair of blocks is large.
    block = F.pmod(F.xxhash64("query_id"), F.lit(max(1, -(-count // BLOCK_ROWS)))).alias("block")
    asked = scratch.save(asked.mapInArrow(measure, "query_id long, vector array<double>, away array<double>").withColumn("block", block))
    to_pivot = F.element_at("away", (F.floor(F.col("ring") / 1000) + 1).cast("int"))
    gap = F.greatest(to_pivot - F.col("high"), F.col("low") - to_pivot, F.lit(0.0))
    parted = placed.join(rings.select("ring", "parts"), "ring").withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts").cast("int")).select("ring", "part", "vec_id", "vector")

    def search(visits: DataFrame) -> DataFrame:
        """Compare queries with the rings they visit; visits has query_id, vector, block, ring and parts."""
        visits = visits.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        wanted = visits.select(F.col("ring").alias("in_ring"), F.col("block").alias("for_block")).distinct()
        met = parted.select(F.col("ring").alias("in_ring"), F.col("part").alias("in_part"), "vec_id", "vector").join(wanted, "in_ring")
        return visits.groupBy("ring", "part", "block").cogroup(met.groupBy("in_ring", "in_part", "for_block")).applyInArrow(_best(k, size), _FOUND)

    # As many rows as there are rings: PIVOTS * (RINGS + 1) at most.
    every = asked.crossJoin(F.broadcast(rings)).withColumn("gap", gap)
    home = every.groupBy("query_id").agg(F.min_by("ring", F.struct("gap", F.abs(to_pivot - (F.col("low") + F.col("high")) / 2), "ring")).alias("home"))
    home = scratch.save(home)
    first = scratch.save(search(every.join(home, "query_id").where("ring = home").select("query_id", "vector", "block", "ring", "parts")))
    last = first.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("least"))
    bounds = scratch.save(home.join(last, "query_id", "left").select("query_id", "home", F.when(F.col("n") >= k, F.col("least")).alias("least")))
    # The distance of a vector with score s from a query q is sqrt(|q|^2 + reach - 2 s).
    limit = F.sqrt(F.greatest(square + reach - 2 * F.col("least"), F.lit(0.0))) * (1 + 1e-9) + 1e-6
    rest = every.join(bounds, "query_id").where((F.col("ring") != F.col("home")) & (F.col("least").isNull() | (F.col("gap") <= limit)))
    found = first.union(search(rest.select("query_id", "vector", "block", "ring", "parts")))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
