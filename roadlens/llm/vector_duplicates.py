"""Near-duplicate vectors by cosine, compared in tiles along principal components.

Vectors of length one are turned so that the directions in which they vary most come first. A tile comparison
multiplies the leading components only. What the others can add is at most the product of the lengths of the two
remainders; pairs that can't reach the threshold with that are done. The rest get further components, and the last
ones their exact cosine. Every pair of tiles is a task of its own, which returns counts and a spanning forest of its
links, not the links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.components import connected_components
from roadlens.llm.scratch import Scratch
from roadlens.llm.vectors import longest, padded, usable

#: Vectors in a tile, about; and rows of a tile that are multiplied at once.
TILE_ROWS, STEP_ROWS = 4096, 512
#: Vectors from which the principal components are learned.
SAMPLE_ROWS = 4000


def principal_axes(sample: np.ndarray) -> np.ndarray:
    """An orthogonal basis, as columns, along which vectors vary from most to least. Any sample gives right results."""
    return np.linalg.eigh(sample.T @ sample)[1][:, ::-1] if len(sample) else np.eye(sample.shape[1])


def close_pairs(left: np.ndarray, right: np.ndarray, axes: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The places of all pairs with a cosine of at least threshold, a block of rows at a time."""
    left, right = (x / np.sqrt((x**2).sum(axis=1, keepdims=True)) for x in (left, right))
    turned = left @ axes, right @ axes
    steps = [d for d in (left.shape[1] // 4, left.shape[1] // 2) if d]
    for at in range(0, len(left), STEP_ROWS):
        rows, columns, reached = None, None, 0.0
        for before, d in zip([0, *steps], steps):
            a, b = turned[0][at : at + STEP_ROWS], turned[1]
            rest = np.sqrt((a[:, d:] ** 2).sum(axis=1)), np.sqrt((b[:, d:] ** 2).sum(axis=1))
            if rows is None:
                product = a[:, :d] @ b[:, :d].T
                rows, columns = np.nonzero(product >= threshold - 1e-9 - rest[0][:, None] * rest[1][None, :])
                reached = product[rows, columns]
            else:
                reached = reached + np.einsum("ij,ij->i", a[rows, before:d], b[columns, before:d])
                open_ = reached + rest[0][rows] * rest[1][columns] >= threshold - 1e-9
                rows, columns, reached = rows[open_], columns[open_], reached[open_]
        if rows is None:
            rows, columns = (x.ravel() for x in np.indices((len(left[at : at + STEP_ROWS]), len(right))))
        close = np.einsum("ij,ij->i", left[at + rows], right[columns]) >= threshold
        yield at + rows[close], columns[close]


def _forest(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of n places the least place that the links a-b reach."""
    label = np.arange(n)
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _compare_tiles(axes: np.ndarray, threshold: float):
    def run(table: pa.Table) -> pa.Table:
        first, second = table.column("first")[0].as_py(), table.column("second")[0].as_py()
        ids, tiles = table.column("vec_id").to_numpy(), table.column("tile").to_numpy()
        vectors = table.column("vector").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        left, right = np.flatnonzero(tiles == first), np.flatnonzero(tiles == second)
        counts, label = np.zeros(len(ids), dtype=np.int64), np.arange(len(ids))
        if len(left) and len(right):
            for a, b in close_pairs(vectors[left], vectors[right], axes, threshold):
                a, b = left[a], right[b]
                if first == second:
                    a, b = a[a != b], b[a != b]  # each pair comes in both directions
                    counts += np.bincount(a, minlength=len(ids))
                else:
                    counts += np.bincount(a, minlength=len(ids)) + np.bincount(b, minlength=len(ids))
                label = _forest(np.concatenate([a, np.arange(len(ids))]), np.concatenate([b, label]), len(ids))
        linked = np.flatnonzero(counts)
        return pa.table({"vec_id": ids[linked], "to": ids[label[linked]], "links": counts[linked]})

    return run


def vector_duplicates(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Group vectors with a cosine of at least `threshold`.

    vectors has vec_id (long) and vector (array of double). Returns for each row vec_id, n_links (other vectors
    linked directly), component_id (the smallest vec_id reachable, its own included) and kept (vec_id =
    component_id). Vectors that are null, empty or zero, or hold a null or a non-finite component, link with
    nothing; shorter ones count as if zeros followed. Rows without an id are left out. Rows that repeat an id are
    linked vectors each, but share their component. An empty table gives no rows.
    """
    scratch = Scratch(vectors.sparkSession)
    rows = vectors.select("vec_id", "vector").where("vec_id IS NOT NULL")
    usable_rows = rows.where(usable(F.col("vector")) & F.exists("vector", lambda x: x != 0))
    size = longest(usable_rows) or 1
    data = usable_rows.select("vec_id", padded(F.col("vector"), size).alias("vector"))
    sample = np.array([x.vector for x in data.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ROWS).collect()]).reshape(-1, size)
    axes = principal_axes(sample / np.sqrt((sample**2).sum(axis=1, keepdims=True)))
    tiles = max(1, -(-data.count() // TILE_ROWS))
    dealt = (
        data.withColumn("tile", F.pmod(F.xxhash64("vec_id"), F.lit(tiles)).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))))
        .select("vec_id", "vector", "tile", F.least("tile", "other").alias("first"), F.greatest("tile", "other").alias("second"))
    )
    found = scratch.save(dealt.groupBy("first", "second").applyInArrow(_compare_tiles(axes, threshold), "vec_id long, to long, links long"))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    reached = connected_components(found.select(F.col("vec_id").alias("a"), F.col("to").alias("b")), scratch).withColumnRenamed("id", "vec_id")
    return (
        rows.select("vec_id")
        .join(links, "vec_id", "left")
        .join(reached, "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )
