"""Packing token sequences by the sum-of-squares rule."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.tokens import encoder

SCHEMA = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"
#: Bytes of token ids that a task holds while it places them.
CHUNK_BYTES = 32 << 20


class Packer:
    """Places pieces in sequences of `capacity` tokens.

    A piece goes where the squared counts of open sequences, by the tokens still free in them, become
    smallest in sum. That keeps sequences with different free lengths at hand for the pieces to come. A new
    sequence is opened only when no open one has room.
    """

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.next = capacity, first_sequence
        self.counts = np.zeros(capacity + 1, dtype=np.int64)
        self.open: defaultdict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """The sequence and the offset in it for a piece of this length."""
        free = np.flatnonzero(self.counts[length:]) + length
        if len(free):
            left = free - length
            change = 1 - 2 * self.counts[free] + np.where(left > 0, 2 * self.counts[left] + 1, 0)
            gap = int(free[np.argmin(change)])
            self.counts[gap] -= 1
            sequence = self.open[gap].pop()
        else:
            gap, sequence = self.capacity, self.next
            self.next += 1
        if gap > length:
            self.counts[gap - length] += 1
            self.open[gap - length].append(sequence)
        return sequence, self.capacity - gap


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 2, special_tokens: bool = False) -> DataFrame:
    """Encode documents and pack them into sequences of at most `capacity` tokens.

    docs has doc_id and text; other columns are not read. Every text is encoded whole and followed by
    end_id; for special_tokens see `Encoder`. A longer document is cut into pieces of `capacity` tokens, of which the first may be shorter.
    Returns per piece: doc_id, piece (from 0), start (the document's tokens before it), length, ids
    (little-endian 32-bit numbers), sequence_id, and offset in that sequence, without gaps.

    Every task packs the documents it reads, the longest first, a bounded chunk at a time, and carries its
    open sequences to the next chunk. So nothing is shuffled, and a task leaves only a few sequences part full.
    A null or empty text is the end token alone. Repeated rows are packed once each. A null doc_id stays
    null. An empty table gives no rows.
    """

    def place(packer: Packer, rows: list[tuple], payloads: list[bytes]) -> pa.RecordBatch:
        order = sorted(range(len(rows)), key=lambda i: -rows[i][3])
        places = [packer.place(rows[i][3]) for i in order]
        columns = [pa.array([rows[i][c] for i in order], kind) for c, kind in enumerate((pa.int64(), pa.int32(), pa.int64(), pa.int64()))]
        columns += [pa.array([payloads[i] for i in order], pa.binary()), *(pa.array([p[c] for p in places], pa.int64()) for c in (0, 1))]
        return pa.RecordBatch.from_arrays(columns, names=["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer_file, special_tokens).encode, np.array([end_id], dtype="<u4").tobytes()
        packer = Packer(capacity, TaskContext.get().partitionId() << 40)
        rows, payloads, held = [], [], 0
        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), encode(batch.column(1))):
                ids += end
                total = len(ids) // 4
                edges = [0, *range(total % capacity or capacity, total + 1, capacity)]
                for piece, (start, stop) in enumerate(zip(edges[:-1], edges[1:])):
                    rows.append((doc_id, piece, start, stop - start))
                    payloads.append(ids[4 * start : 4 * stop])
                held += len(ids)
                if held >= CHUNK_BYTES:
                    yield place(packer, rows, payloads)
                    rows, payloads, held = [], [], 0
        if rows:
            yield place(packer, rows, payloads)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, SCHEMA)
