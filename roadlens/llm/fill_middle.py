"""Fill-in-the-middle texts: a text is cut at two line ends, and its middle moved to the end.

Where the cuts fall depends on how many lines a text has. Texts of a corpus share much, so lines aren't counted anew
in every text. A rolling hash over the last 32 bytes ends a chunk wherever some of its bits are all set; so what two
texts share is cut into the same chunks in both. A chunk's summary (line ends, characters, markers) is remembered by
its content. Adding up the summaries of a text's chunks gives its number of lines and the one chunk that holds a cut,
and only that chunk is searched.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.llm.hashing import row_blocks, utf8_parts

#: What begins the prefix, the suffix and the middle in a rearranged text.
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
_LINE_END = 10
#: A random number for each byte value.
_GEAR = np.random.Generator(np.random.PCG64(20250117)).integers(0, 2**32, 256, dtype=np.uint32)
#: Bits of the rolling hash that are all set where a chunk ends: one place in 512.
_ENDS = np.uint32(0x1FF << 23)


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """The places after which chunks end, by a hash of the 32 bytes before each place."""
    rolling = _GEAR[data]
    for width in (1, 2, 4, 8, 16):  # from the hash of `width` bytes to that of twice as many
        rolling[width:] = rolling[width:] + (rolling[:-width] << np.uint32(width))
    return np.flatnonzero((rolling & _ENDS) == _ENDS) + 1


class ChunkSummaries:
    """Line ends, characters and markers of chunks, remembered by content.

    Chunks are told apart by their bytes, not only by a hash. All are forgotten when they add up to `most_bytes`.
    """

    def __init__(self, most_bytes: int = 64 << 20):
        self._known: dict[bytes, tuple[int, int, int]] = {}
        self._most, self._held = most_bytes, 0

    def of(self, chunk: bytes) -> tuple[int, int, int]:
        found = self._known.get(chunk)
        if found is None:
            self._held += len(chunk)
            if self._held > self._most:
                self._known.clear()
                self._held = len(chunk)
            markers = sum(map(chunk.count, (PREFIX, SUFFIX, MIDDLE)))
            found = self._known[chunk] = chunk.count(b"\n"), len(chunk) - _continued(chunk), markers
        return found


def _continued(data: bytes | np.ndarray) -> int:
    """The number of UTF-8 bytes that continue a character."""
    values = np.frombuffer(data, np.uint8) if isinstance(data, bytes) else data
    return int(np.count_nonzero((values & 0xC0) == 0x80))


class _Block:
    """The texts of consecutive rows, with the summaries of their chunks added up."""

    def __init__(self, data: np.ndarray, edges: np.ndarray, summaries: ChunkSummaries):
        self.data, self.edges = data, edges
        self.cuts = np.unique(np.concatenate([chunk_ends(data), edges]))
        raw, cuts = data.tobytes(), self.cuts.tolist()
        found = np.array([summaries.of(raw[a:b]) for a, b in zip(cuts, cuts[1:])], np.int64).reshape(-1, 3)
        self.raw = raw
        self.lines, self.chars, self.markers = np.vstack([np.zeros(3, np.int64), found.cumsum(axis=0)]).T
        self.rows = np.searchsorted(self.cuts, edges)
        # Markers that a chunk's end divides; a text's end divides none.
        inner = np.setdiff1d(self.cuts, edges)
        around = {s for at in inner.tolist() for s in (at - 2, at - 1) if raw[max(s, 0) : s + 3] in (PREFIX, SUFFIX, MIDDLE)}
        starts = np.array(sorted(around), np.int64)
        within = np.searchsorted(edges, starts, side="right") == np.searchsorted(edges, starts + 2, side="right")
        self.divided = np.bincount(np.searchsorted(edges, starts[within], side="right") - 1, minlength=len(edges))

    def count(self, row: int) -> tuple[int, bool]:
        """The number of lines of a row's text, and whether it holds a marker."""
        first, last = self.rows[row], self.rows[row + 1]
        begin, end = self.edges[row], self.edges[row + 1]
        open_line = end > begin and self.data[end - 1] != _LINE_END
        marked = self.markers[last] > self.markers[first] or self.divided[row] > 0
        return int(self.lines[last] - self.lines[first]) + int(open_line), bool(marked)

    def cut(self, row: int, line: int) -> tuple[int, int]:
        """Where a row's text is cut after so many lines: the place in the block, and the characters before it."""
        first, last = self.rows[row], self.rows[row + 1]
        wanted = self.lines[first] + line
        if line == 0:
            return int(self.edges[row]), 0
        if wanted > self.lines[last]:  # after a last line without an end
            return int(self.edges[row + 1]), int(self.chars[last] - self.chars[first])
        chunk = int(np.searchsorted(self.lines, wanted)) - 1
        begin = int(self.cuts[chunk])
        piece = self.data[begin : int(self.cuts[chunk + 1])]
        size = int(np.flatnonzero(piece == _LINE_END)[wanted - self.lines[chunk] - 1]) + 1
        return begin + size, int(self.chars[chunk] - self.chars[first]) + size - _continued(piece[:size])


def fill_in_middle(docs: DataFrame, seed: int = 7, percent: int = 100, suffix_first: int = 50) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) for every row: the text with its middle at the end.

    docs has doc_id (long) and text; other columns are not read. n is the number of lines; a last one without a line
    feed counts. A hash of the seed and doc_id chooses the two cuts, each after 0 to n lines, and the form, so that
    reruns agree: `percent` of 100 texts are rearranged, and `suffix_first` of 100 of those begin with the suffix.

    * psm: `<P>` prefix `<S>` suffix `<M>` middle
    * spm: `<S>` suffix `<P>` prefix `<M>` middle
    * plain: the text as it is, with null counts of characters. A text that holds one of the markers, or is null or
      empty, is always plain.

    Repeated rows give repeated rows, rows without a doc_id are treated alike, and an empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summaries = ChunkSummaries()
        for batch in batches:
            ids = batch.column(0).to_pylist()
            offsets, data = utf8_parts(batch.column(1))
            for first, last in row_blocks(offsets):
                low = int(offsets[first])
                block = _Block(data[low : int(offsets[last])], offsets[first : last + 1] - low, summaries)
                rows = [_rearrange(block, row, ids[first + row], seed, percent, suffix_first) for row in range(last - first)]
                columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()))]
                columns[-1] = columns[-1].cast(pa.string())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), *columns], names=_COLUMNS)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


_COLUMNS = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]


def _rearrange(block: _Block, row: int, doc_id: int | None, seed: int, percent: int, suffix_first: int) -> tuple[int, str, int | None, int | None, bytes]:
    n, marked = block.count(row)
    begin, end = int(block.edges[row]), int(block.edges[row + 1])
    one, two, chosen, order = struct.unpack(">4I", sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()[:16])
    if marked or not n or chosen % 100 >= percent:
        return n, "plain", None, None, block.raw[begin:end]
    (start, before), (stop, until) = (block.cut(row, line) for line in sorted((one % (n + 1), two % (n + 1))))
    prefix, middle, suffix = block.raw[begin:start], block.raw[start:stop], block.raw[stop:end]
    if order % 100 < suffix_first:
        form, output = "spm", SUFFIX + suffix + PREFIX + prefix + MIDDLE + middle
    else:
        form, output = "psm", PREFIX + prefix + SUFFIX + suffix + MIDDLE + middle
    return n, form, before, until - before, output


def restore_text(output: Column, form: Column) -> Column:
    """The text that a form's output was made from."""
    parts = F.split(output, "<[PSM]>", -1)  # rearranged texts hold no other markers
    return F.when(form == "plain", output).when(form == "psm", F.concat(parts[1], parts[3], parts[2])).otherwise(F.concat(parts[2], parts[3], parts[1]))
