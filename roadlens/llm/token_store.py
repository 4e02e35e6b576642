"""Token ids in binary files, with constant-time access by document key.

A store is a folder of shards. A shard holds the documents of one range of keys, in ascending order:

* `N.ids`: the token ids of its documents one after another, as little-endian 16-bit numbers, or 32-bit
  ones if the vocabulary needs them;
* `N.npz`: a minimal perfect hash over its keys, and for each of its slots a fingerprint of the key, and
  the place and number of the document's ids.

The hash has levels of bits. A key belongs to the first level where no other key shares its bit; its slot is
the number of set bits before that one. Keys themselves are not stored: the fingerprint tells foreign keys.
"""

from __future__ import annotations

import io
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.hashing import mix
from roadlens.llm.tokens import encoder


def _level_hash(keys: np.ndarray, level: int) -> np.ndarray:
    return mix(keys.view(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64))


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (_level_hash(keys, 1000) >> np.uint64(32)).astype(np.uint32)


class PerfectHash:
    """Numbers n distinct 64-bit keys from 0 to n - 1.

    Bits are kept in words of 64, with the number of set bits before each word. So a key's number takes one look at a
    word for each level, however many keys there are.
    """

    def __init__(self, sizes: np.ndarray, words: np.ndarray):
        self.sizes, self.words = sizes, words
        counts = np.bitwise_count(words).astype(np.int64)
        self._before = counts.cumsum() - counts

    @staticmethod
    def build(keys: np.ndarray) -> PerfectHash:
        sizes, levels = [], []
        while len(keys):
            size = 2 * len(keys)
            at = (_level_hash(keys, len(sizes)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            sizes.append(size)
            levels.append(alone)
            keys = keys[~alone[at]]
        bits = np.concatenate([*levels, np.zeros(-sum(sizes) % 64, dtype=bool)])
        return PerfectHash(np.array(sizes, dtype=np.int64), np.packbits(bits, bitorder="little").view("<u8"))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number; -1, or that of another key, for a key not among those built with."""
        out, base = np.full(len(keys), -1, dtype=np.int64), 0
        for level, size in enumerate(self.sizes):
            open_ = np.flatnonzero(out < 0)
            at = base + (_level_hash(keys[open_], level) % np.uint64(size)).astype(np.int64)
            word, bit = self.words[at >> 6], np.uint64(1) << (at & 63).astype(np.uint64)
            hit = (word & bit) > 0
            out[open_[hit]] = (self._before[at >> 6] + np.bitwise_count(word & (bit - np.uint64(1))))[hit]
            base += int(size)
        return out


@dataclass(frozen=True)
class Store:
    """A written store: its folder, the type of its ids, and per shard its number, least key and first token."""

    folder: str
    id_type: str
    shards: tuple[int, ...]
    first_keys: tuple[int, ...]
    starts: tuple[int, ...]


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and its path there.

    Spark's names for S3, `s3a://` and `s3n://`, are read as `s3://`. Local paths, `file:`, `hdfs://`, `gs://`, `abfs://` and
    `abfss://` work as they are.
    """
    try:
        return fs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", folder))
    except pa.ArrowInvalid as failure:
        raise ValueError(f"a token store can't be kept in {folder}: use a folder in S3, HDFS, Google Cloud Storage, Azure (abfss) or a shared file system") from failure


def _put(folder: str, name: str, write) -> None:
    """Write a file under a name of its own and then rename it, so that a repeated task replaces it whole."""
    files, path = open_folder(folder)
    files.create_dir(path, recursive=True)
    part = f"{path}/.{name}.{uuid.uuid4().hex}"
    with files.open_output_stream(part) as out:
        write(out)
    files.move(part, f"{path}/{name}")


def write_store(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 2, special_tokens: bool = False) -> Store:
    """Encode documents and write them to a new store in ascending order of doc_id.

    docs has doc_id (long) and text; other columns are not read. Every text is encoded whole and followed
    by end_id; a null or empty text is that id alone. Rows without a doc_id have no key and are left out. Rows
    that repeat a doc_id are stored one after another, and the key gives them all. An empty table gives a
    store without shards. folder is a path or URI that every executor can write to; see `open_folder`. For
    special_tokens see `Encoder`.
    """
    open_folder(folder)  # fails here rather than in every task
    id_type = "<u2" if encoder(tokenizer_file, special_tokens).vocabulary <= 1 << 16 else "<u4"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, keys, sizes = TaskContext.get().partitionId(), [], []
        encode, end = encoder(tokenizer_file, special_tokens).encode, np.array([end_id], dtype=id_type).tobytes()

        def write(out) -> None:
            for batch in batches:
                keys.append(batch.column(0).to_numpy())
                for ids in encode(batch.column(1)):
                    out.write(np.frombuffer(ids, "<u4").astype(id_type).tobytes() + end)
                    sizes.append(len(ids) // 4 + 1)

        _put(folder, f"{shard}.ids", write)
        if not sizes:
            return
        rows, lengths = np.concatenate(keys), np.array(sizes, dtype=np.int64)
        distinct, first = np.unique(rows, return_index=True)
        index, starts = PerfectHash.build(distinct), np.cumsum(lengths) - lengths
        slots = index.slots(distinct)
        columns = {"prints": _fingerprints(distinct), "starts": starts[first], "lengths": np.add.reduceat(lengths, first)}
        for name, values in columns.items():
            columns[name] = np.empty_like(values)
            columns[name][slots] = values
        packed = io.BytesIO()
        np.savez(packed, sizes=index.sizes, words=index.words, **columns)
        _put(folder, f"{shard}.npz", lambda out: out.write(packed.getvalue()))
        yield pa.RecordBatch.from_pydict({"shard": [shard], "first_key": [int(distinct[0])], "tokens": [int(lengths.sum())]})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    written = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(run, "shard long, first_key long, tokens long")
    shards = sorted(written.collect(), key=lambda s: s.first_key)  # one row for each file
    starts = np.cumsum([0, *(s.tokens for s in shards)])[:-1]
    return Store(folder, id_type, tuple(s.shard for s in shards), tuple(s.first_key for s in shards), tuple(map(int, starts)))


@lru_cache(maxsize=2)
def _index(folder: str, shard: int) -> tuple[PerfectHash, np.ndarray, np.ndarray, np.ndarray]:
    files, path = open_folder(folder)
    with files.open_input_file(f"{path}/{shard}.npz") as file:
        found = np.load(io.BytesIO(file.read()))
    return PerfectHash(found["sizes"], found["words"]), found["prints"], found["starts"], found["lengths"]


def read_store(keys: DataFrame, store: Store) -> DataFrame:
    """Look up documents by key.

    keys has doc_id (long). Returns doc_id, start (the ids of all documents before it in the store),
    n_tokens and ids (little-endian 32-bit numbers) for each row whose key the store has; another key passes
    for one of the store's with a probability of 2**-32. Null keys are not found. Keys are sorted into
    ranges first, so that a task reads few shards, mostly in order.
    """
    if not store.shards:
        return keys.select(F.col("doc_id").cast("long").alias("doc_id"), F.lit(0).cast("long").alias("start"), F.lit(0).cast("long").alias("n_tokens"), F.lit(b"").alias("ids")).where("false")
    width = int(store.id_type[-1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = open_folder(store.folder)
        for batch in batches:
            wanted = batch.column(0).to_numpy()
            shard_of = np.searchsorted(np.array(store.first_keys), wanted, side="right") - 1
            for at in np.unique(shard_of[shard_of >= 0]):
                own = wanted[shard_of == at]
                index, prints, starts, lengths = _index(store.folder, store.shards[at])
                slots = index.slots(own)
                found = (slots >= 0) & (prints[slots] == _fingerprints(own))
                own, slots = own[found], slots[found]
                with files.open_input_file(f"{path}/{store.shards[at]}.ids") as file:
                    ids = [np.frombuffer(file.read_at(width * n, width * start), store.id_type).astype("<u4").tobytes() for start, n in zip(starts[slots].tolist(), lengths[slots].tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(starts[slots] + store.starts[at]), pa.array(lengths[slots]), pa.array(ids, pa.binary())], names=["doc_id", "start", "n_tokens", "ids"])

    rows = keys.select(F.col("doc_id").cast("long").alias("doc_id")).where("doc_id IS NOT NULL")
    return rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")
