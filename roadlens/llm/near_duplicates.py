"""Near-duplicate documents by MinHash signatures and a multi-index Hamming join.

Every document's set of word shingles gets a signature of MinHash symbols of 16 bits. The signature is
cut into chunks. By the pigeonhole principle, two signatures that differ in at most
`chunks * (errors + 1) - 1` symbols agree, up to `errors` symbols, in one chunk at least. So each chunk
is indexed once for every choice of `errors` symbols left out, and the documents that share an index key
are the candidates: no pair under that distance is missed. At a similarity of 0.8 the signatures of the
default settings share no key with a probability of 2e-5, and less above it.

Candidates are confirmed on the full shingle sets. Documents with the same set are one class from the
start. Classes that share keys are grouped around the smallest id among them, and large groups are cut into
tiles that are compared pairwise, each tile pair in a task of its own. A task skips pairs that its links
connect already, and returns only a spanning forest of the links, so no group yields all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from roadlens.llm import hashing
from roadlens.llm.components import connected_components
from roadlens.llm.scratch import Scratch


@dataclass(frozen=True)
class Signature:
    """How signatures are cut: chunks of so many symbols, each found with up to `errors` differing."""

    chunks: int = 8
    chunk_symbols: int = 5
    errors: int = 1

    @property
    def symbols(self) -> int:
        return self.chunks * self.chunk_symbols

    @property
    def guaranteed_distance(self) -> int:
        """Signatures that differ in at most so many symbols always become candidates."""
        return self.chunks * (self.errors + 1) - 1


#: Rows and bytes of shingle hashes that one side of a tile comparison holds, about.
TILE_ROWS, TILE_BYTES = 256, 16 << 20


def shingle_sets(texts: pa.Array, k: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For blocks of rows: first and last row, the sorted distinct shingle hashes, where each row's begin."""
    offsets, data = hashing.utf8_parts(texts)
    for first, last in hashing.row_blocks(offsets):
        found, bounds = hashing.shingles(hashing.hash_words(data, offsets[first : last + 1], hashing.SPACED_WORDS), k)
        for a, b in zip(bounds[:-1], bounds[1:]):
            found[a:b].sort()
        new = np.ones(len(found), dtype=bool)
        new[1:] = found[1:] != found[:-1]
        new[bounds[:-1][np.diff(bounds) > 0]] = True
        yield first, last, found[new], np.concatenate([[0], np.cumsum(new)])[bounds]


def _per_row(values: np.ndarray, bounds: np.ndarray, how: np.ufunc) -> np.ndarray:
    """Reduce each row's values; rows without values get 0."""
    out, full = np.zeros(len(bounds) - 1, dtype=np.uint64), np.diff(bounds) > 0
    if full.any():
        out[full] = how.reduceat(values, bounds[:-1][full])
    return out


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.astype(np.uint64).view(np.int64))


SKETCH_SCHEMA = "doc_id long, n_shingles long, set_a long, set_b long, signature binary"


def sketch(docs: DataFrame, shingle_words: int, signature: Signature) -> DataFrame:
    """Per row of docs (doc_id, text): its set's size and 128-bit identity, and its MinHash signature."""
    factors = np.random.Generator(np.random.PCG64(7)).integers(0, 2**63, signature.symbols, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, found, bounds in shingle_sets(batch.column(1), shingle_words):
                symbols = np.empty((last - first, signature.symbols), dtype=np.uint16)
                for i, factor in enumerate(factors):
                    symbols[:, i] = hashing.mix(_per_row(found * factor, bounds, np.minimum)) >> np.uint64(48)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, last - first),
                        pa.array(np.diff(bounds)),
                        _signed(_per_row(found, bounds, np.add)),
                        _signed(_per_row(hashing.mix(found + np.uint64(1)), bounds, np.add)),
                        pa.array([row.tobytes() for row in symbols], pa.binary()),
                    ],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "signature"],
                )

    return docs.mapInArrow(run, SKETCH_SCHEMA)


def index_keys(classes: DataFrame, signature: Signature) -> DataFrame:
    """(key, doc_id): each chunk of a signature, once for every choice of `errors` symbols left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            symbols = np.frombuffer(b"".join(batch.column(1).to_pylist()), dtype=np.uint16).reshape(-1, signature.chunks, signature.chunk_symbols).astype(np.uint64)
            choices = list(combinations(range(signature.chunk_symbols), signature.chunk_symbols - signature.errors))
            for number, kept in enumerate(choices):
                part = symbols[:, :, list(kept)]
                keys = np.zeros(part.shape[:2], dtype=np.uint64) + np.arange(signature.chunks, dtype=np.uint64) * np.uint64(len(choices)) + np.uint64(number)
                for i in range(part.shape[2]):
                    keys = hashing.mix(keys * np.uint64(0x9E3779B97F4A7C15) + part[:, :, i] + np.uint64(1))
                yield pa.RecordBatch.from_arrays([_signed(keys.ravel()), pa.array(np.repeat(batch.column(0).to_numpy(), signature.chunks))], names=["key", "doc_id"])

    return classes.select("doc_id", "signature").mapInArrow(run, "key long, doc_id long")


def _sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, shingles): the sorted distinct shingle hashes of each text, as 64-bit numbers in binary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, found, bounds in shingle_sets(batch.column(1), shingle_words):
                sets = [found[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), pa.array(sets, pa.binary())], names=["doc_id", "shingles"])

    return docs.mapInArrow(run, "doc_id long, shingles binary")


def linked(left: list[np.ndarray], right: list[np.ndarray], percent: int, same: bool) -> list[tuple[int, int]]:
    """A spanning forest of the links between two lists of sets, given as sorted distinct numbers.

    Sets are linked if 100 * intersection >= percent * union. Positions in right follow those in left;
    same says that both are one list, whose sets are compared with each other.
    """
    flat, sizes = np.concatenate(right), np.array([len(x) for x in right])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    shift = 0 if same else len(left)
    group = np.arange(shift + len(right))
    out = []
    for i, own in enumerate(left):
        open_ = (group[shift:] != group[i]) & (100 * np.minimum(sizes, len(own)) >= percent * np.maximum(sizes, len(own)))
        if same:
            open_[: i + 1] = False
        picked = np.flatnonzero(open_)
        if not len(picked):
            continue
        if len(picked) * 2 < len(right):
            values = np.concatenate([right[j] for j in picked])
            edges = np.concatenate([[0], np.cumsum(sizes[picked])[:-1]])
        else:
            values, edges, picked = flat, starts, np.arange(len(right))
        places = np.minimum(np.searchsorted(own, values), len(own) - 1)
        common = np.add.reduceat((own[places] == values).astype(np.int64), edges)
        close = open_[picked] & (100 * common >= percent * (sizes[picked] + len(own) - common))
        for j in picked[close]:
            a, b = group[i], group[shift + j]
            if a != b:
                group[group == b] = a
                out.append((i, shift + int(j)))
    return out


def _compare_tiles(percent: int):
    def run(table: pa.Table) -> pa.Table:
        first, second = table.column("first")[0].as_py(), table.column("second")[0].as_py()
        table = table.sort_by("doc_id")
        tiles, ids = table.column("tile").to_numpy(), table.column("doc_id").to_numpy()
        sets = [np.frombuffer(x, dtype=np.uint64) for x in table.column("shingles").to_pylist()]
        left, right = np.flatnonzero(tiles == first), np.flatnonzero(tiles == second)
        pairs = []
        if len(left) and len(right):
            order = left if first == second else np.concatenate([left, right])
            pairs = [(ids[order[a]], ids[order[b]]) for a, b in linked([sets[i] for i in left], [sets[i] for i in right], percent, first == second)]
        return pa.table({"a": pa.array([int(a) for a, _ in pairs], pa.int64()), "b": pa.array([int(b) for _, b in pairs], pa.int64())})

    return run


def one_row_each(rows: DataFrame, content: str, scratch: Scratch) -> DataFrame:
    """One row of each doc_id: that with the longest content, or else the last by all columns in their order.

    Rows without a doc_id all stay. Only rows whose doc_id repeats are shuffled. Columns without an order, such as maps,
    compare by their JSON text.
    """
    repeated = scratch.save(rows.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id"))
    ordered = (rows[f.name] if isinstance(f.dataType, AtomicType) else F.to_json(F.struct(rows[f.name])) for f in rows.schema)
    last = F.max_by(F.struct("*"), F.struct(F.length(content), *ordered))
    once = rows.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(last.alias("last")).select("last.*")
    return rows.join(repeated, "doc_id", "left_anti").select(*rows.columns).union(once)


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, signature: Signature = Signature()) -> DataFrame:
    """Group near-duplicate documents.

    docs has doc_id (long) and text; other columns are not read. Returns for each row doc_id, n_shingles
    (distinct shingles), component_id (the smallest doc_id reachable over links, its own included) and
    kept (doc_id = component_id). Two documents are linked if their shingle sets' intersection is at least
    `percent` hundredths of the union. Words lie between ASCII white space, A-Z read as a-z.

    A text of fewer words than a shingle has its whole word sequence as the one shingle. A null, empty or
    blank text has no shingles and links with nothing. Rows without a doc_id are left out. Rows that
    repeat a doc_id are taken to repeat its text, and each of them is returned. An empty table gives no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    scratch = Scratch(docs.sparkSession)
    sketches = scratch.save(sketch(docs, shingle_words, signature))
    full = sketches.where("n_shingles > 0")
    classes = scratch.save(full.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("doc_id"), F.min("n_shingles").alias("n_shingles"), F.min("signature").alias("signature")))

    keys = index_keys(classes, signature)
    shared = scratch.save(keys.groupBy("key").agg(F.min("doc_id").alias("leader"), F.count("*").alias("n")).where("n > 1").select("key", "leader"))
    groups = scratch.save(keys.join(shared, "key").select("leader", "doc_id").distinct())
    members = groups.join(classes.select("doc_id", "n_shingles"), "doc_id")
    sizes = scratch.save(
        members.groupBy("leader")
        .agg(F.greatest(F.ceil(F.count("*") / TILE_ROWS), F.ceil(F.sum("n_shingles") * 8 / TILE_BYTES)).cast("int").alias("tiles"))
    )
    # Each member goes to every pair of tiles that its own tile is in.
    dealt = (
        groups.join(sizes, "leader")
        .withColumn("tile", F.pmod(F.xxhash64("doc_id"), "tiles").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .select("leader", "doc_id", "tile", F.least("tile", "other").alias("first"), F.greatest("tile", "other").alias("second"))
    )
    wanted = scratch.save(groups.select("doc_id").distinct())
    sets = scratch.save(_sets(docs.join(wanted, "doc_id", "left_semi"), shingle_words))
    found = dealt.join(one_row_each(sets, "shingles", scratch), "doc_id").groupBy("leader", "first", "second").applyInArrow(_compare_tiles(percent), "a long, b long")

    rows = full.join(classes.select("set_a", "set_b", F.col("doc_id").alias("class_id")), ["set_a", "set_b"])
    reached = connected_components(found, scratch).toDF("class_id", "component_id")
    in_class = rows.join(reached, "class_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "class_id").alias("component_id"))
    empty = sketches.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return in_class.union(empty).withColumn("kept", F.col("doc_id") == F.col("component_id"))
