"""Hashes of words and word shingles, computed for whole Arrow blocks of texts with numpy.

A word's hash is a polynomial over its bytes modulo 2**64. Prefix sums over a block give every
word's hash at once, so the cost is a few array passes over the bytes, with no Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_RNG = np.random.Generator(np.random.PCG64(20240229))
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
#: A random odd number for each byte value; A-Z share those of a-z.
_BYTE = _RNG.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]
_PLACE = _RNG.integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags, true for the byte values in the given inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Words between ASCII white space.
SPACED_WORDS = ~byte_class((0x20, 0x20), (0x09, 0x0D))
#: Words of ASCII letters and digits and of all other characters beyond ASCII.
PLAIN_WORDS = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, one to one."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def utf8_parts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The byte offsets (one more than rows) and the UTF-8 bytes of a text column; null reads as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    return offsets, np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)


def row_blocks(offsets: np.ndarray, most_bytes: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of rows with at most most_bytes of text each, or a single longer row."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most_bytes, side="right")) - 1)
        yield first, last
        first = last


_POWERS: dict[str, np.ndarray] = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS["up"]) < n:
        for name, factor in (("up", _BASE), ("down", _INVERSE)):
            steps = np.full(n, factor, dtype=np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"][:n], _POWERS["down"][:n]


@dataclass
class Words:
    """The words of a range of rows: their hashes, and where each row's words begin (one more than rows)."""

    hashes: np.ndarray
    bounds: np.ndarray


def hash_words(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> Words:
    """Hash the words of consecutive rows; offsets are the rows' places in data, is_word a byte table.

    Words that differ only in the case of A-Z have the same hash.
    """
    low = int(offsets[0])
    block, edges = data[low : int(offsets[-1])], offsets - low
    if not len(block):
        return Words(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    inside = np.zeros(len(block) + 1, dtype=bool)
    inside[:-1] = is_word[block]
    starts = inside[:-1].copy()
    starts[1:] &= ~inside[:-2]
    firsts = edges[:-1][edges[:-1] < len(block)]
    starts[firsts] = inside[firsts]  # a word ends with its row
    ends = inside[:-1] & ~inside[1:]
    lasts = firsts[firsts > 0] - 1
    ends[lasts] = inside[lasts]
    begin, end = np.flatnonzero(starts), np.flatnonzero(ends)
    up, down = _powers(len(block))
    sums = np.zeros(len(block) + 1, dtype=np.uint64)
    np.cumsum(_BYTE[block] * up, out=sums[1:])
    return Words(mix((sums[end + 1] - sums[begin]) * down[begin]), np.searchsorted(begin, edges))


def rolling_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """The hash of every k consecutive words, whatever rows they belong to."""
    n = max(0, len(words) - k + 1)
    total = np.zeros(n, dtype=np.uint64)
    for j in range(k):
        total += words[j : j + n] * _PLACE[j]
    return mix(total)


def shingles(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of each row's k-word shingles, and where each row's begin (one more than rows).

    A row with fewer than k words has its whole sequence as one shingle; a row without words has none.
    """
    counts = np.diff(words.bounds)
    here = np.where(counts >= k, counts - k + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(here)])
    out = np.zeros(int(bounds[-1]), dtype=np.uint64)
    rolled, inner = rolling_hashes(words.hashes, k), np.ones(len(words.hashes), dtype=bool)
    for j in range(1, k):
        tails = words.bounds[1:][counts >= j] - j
        inner[tails] = False
    out_full = np.ones(len(out), dtype=bool)
    short = np.flatnonzero((counts > 0) & (counts < k))
    out_full[bounds[short]] = False
    out[out_full] = rolled[inner[: len(rolled)]]
    for r in short:
        own = words.hashes[words.bounds[r] : words.bounds[r + 1]]
        out[bounds[r]] = mix((own * _PLACE[32 : 32 + len(own)]).sum(keepdims=True, dtype=np.uint64) + np.uint64(len(own)))[0]
    return out, bounds
