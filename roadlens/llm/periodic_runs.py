"""Periodic runs of words: stretches such as "very very very", a line typed five times, or a generator's loop.

Texts are compressed to a grammar by Re-Pair: the most frequent pair of neighbouring symbols becomes a new symbol,
again and again, until no pair occurs twice. Repeated text so becomes one symbol, however often it occurs. Every run
crosses the border between the two parts of exactly one symbol that holds all of it. So each symbol's runs across its
border are computed once, moved to all places where the symbol stands, and kept where they can't be extended.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.hashing import mix, row_blocks, utf8_parts

_RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"
#: Pairs of a symbol and a period that are compared at once.
_AT_ONCE = 1 << 20


def re_pair(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[list[int]]]:
    """The symbols that Re-Pair makes of a sequence of ids, and then those that join what is left in a balanced tree.

    Returns for each symbol the first place where it stands, where its second part begins and where it ends there, and
    all its places.
    """
    n, fresh = len(ids), int(ids.max(initial=0)) + 1
    symbols, after, before = ids.tolist(), list(range(1, n + 1)), list(range(-1, n - 1))
    sizes = dict.fromkeys(symbols, 1)
    pairs = ids[:-1].astype(np.int64) * fresh + ids[1:]
    order = np.argsort(pairs, kind="stable")
    groups = np.flatnonzero(np.diff(pairs[order], prepend=-1, append=-1))
    often = np.flatnonzero(np.diff(groups) > 1)
    places = {divmod(int(pairs[order[groups[g]]]), fresh): order[groups[g] : groups[g + 1]].tolist() for g in often}
    waiting = [(-len(where), pair) for pair, where in places.items()]
    heapify(waiting)  # of pairs with as many places, the older one first: symbols grow evenly
    middles, ends, stands = [], [], []
    while waiting:
        pair = heappop(waiting)[1]
        left, right = pair
        standing, taken = [], -1
        for at in places.pop(pair):
            behind = after[at]
            if symbols[at] == left and at != taken and behind < n and symbols[behind] == right:
                standing.append(at)
                taken = behind
        if len(standing) < 2:
            continue
        if waiting and len(standing) < -waiting[0][0]:  # earlier symbols took some of its places
            places[pair] = standing
            heappush(waiting, (-len(standing), pair))
            continue
        sizes[fresh] = sizes[left] + sizes[right]
        middles.append(standing[0] + sizes[left])
        ends.append(standing[0] + sizes[fresh])
        stands.append(standing)
        made = defaultdict(list)
        for at in standing:
            gone = after[at]
            behind, ahead = after[gone], before[at]
            symbols[at], symbols[gone], after[at] = fresh, -1, behind
            if behind < n:
                before[behind] = at
                made[fresh, symbols[behind]].append(at)
            if ahead >= 0:
                made[symbols[ahead], fresh].append(ahead)
        for new, where in made.items():
            if len(where) > 1:
                places[new] = where
                heappush(waiting, (-len(where), new))
        fresh += 1
    edges = [at for at, symbol in enumerate(symbols) if symbol >= 0] + [n]
    while len(edges) > 2:
        stands += [[start] for start in edges[:-2:2]]
        middles += edges[1:-1:2]
        ends += edges[2::2]
        edges = edges[::2] + ([n] if len(edges) % 2 == 0 else [])
    return np.array([where[0] for where in stands], np.int64), np.array(middles, np.int64), np.array(ends, np.int64), stands


class _Stretches:
    """Tells how far a sequence agrees with itself from two places on, forwards or backwards.

    Level k numbers the distinct stretches of 2**k ids. It stops at the level where all are distinct.
    """

    def __init__(self, ids: np.ndarray):
        self.levels, size = [np.unique(ids, return_inverse=True)[1].astype(np.int32)], 1
        while 2 * size <= len(ids) and self.levels[-1].max(initial=0) + 1 < len(self.levels[-1]):
            last = self.levels[-1]
            pairs = last[:-size].astype(np.int64) * (int(last.max()) + 1) + last[size:]
            self.levels.append(np.unique(pairs, return_inverse=True)[1].astype(np.int32))
            size *= 2

    def agree(self, here: np.ndarray, there: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
        """For here < there: the length of the longest equal stretches that begin at both (step 1) or end before both (step -1)."""
        done = np.zeros(len(here), np.int64)
        for level in range(len(self.levels) - 1, -1, -1):
            size, names = 1 << level, self.levels[level]
            fits = np.flatnonzero(most - done >= size)
            a, b = (x[fits] + (done[fits] if step > 0 else -done[fits] - size) for x in (here, there))
            done[fits[names[a] == names[b]]] += size
        return done


def find_runs(ids: np.ndarray, bounds: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The maximal runs of several sequences laid end to end: start, length and smallest period, by start and period.

    Sequence i is ids[bounds[i]:bounds[i + 1]]. A run is at least `least` and two periods long.
    """
    if not len(ids):
        return (np.zeros(0, np.int64),) * 3
    numbers = np.unique(ids, return_inverse=True)[1]
    # A symbol of its own between sequences keeps pairs and runs within them.
    apart = np.insert(numbers, bounds[1:-1], numbers.max() + 1 + np.arange(len(bounds) - 2))
    gaps = np.concatenate([[-1], bounds[1:-1] + np.arange(len(bounds) - 2), [len(apart)]])
    first, middle, end, stands = re_pair(apart)
    inside = np.searchsorted(gaps, middle, side="right") - 1
    start, end = np.maximum(first, gaps[inside] + 1), np.minimum(end, gaps[inside + 1])
    able = np.flatnonzero((end - start >= least) & (start < middle) & (middle < end))

    stretches, size = _Stretches(apart), len(apart)
    by_id = np.sort(apart * size + np.arange(size))
    # A run across the border holds a whole period before it, or one behind it. So the id before the border
    # comes again behind it, or the id behind the border stood before it.
    sides = []
    for anchor, low, high in ((middle[able] - 1, middle[able], end[able]), (middle[able], start[able], middle[able])):
        lower, upper = (np.searchsorted(by_id, apart[anchor] * size + x) for x in (low, high))
        sides.append((anchor, lower, upper - lower))
    symbol, anchor, lower, count = np.tile(able, 2), *(np.concatenate(x) for x in zip(*sides))
    found = [np.zeros((0, 4), np.int64)]
    total = np.concatenate([[0], count.cumsum()])
    at = 0
    while at < len(count):
        to = max(at + 1, int(np.searchsorted(total, total[at] + _AT_ONCE, side="right")) - 1)
        row = np.repeat(np.arange(at, to), count[at:to])
        other = by_id[lower[row] + np.arange(len(row)) - (total[row] - total[at])] % size
        low, high = np.minimum(anchor[row], other), np.maximum(anchor[row], other)
        back = stretches.agree(low, high, low - start[symbol[row]], -1)
        ahead = stretches.agree(low, high, end[symbol[row]] - high, 1)
        period, length = high - low, back + ahead + high - low
        good = (length >= 2 * period) & (length >= least)
        runs = np.stack([symbol[row], low - back, length, period], axis=1)[good]
        found.append(_smallest_periods(runs))
        at = to
    runs = _smallest_periods(np.concatenate(found))

    # To all places of each symbol, and there only what no neighbour extends.
    counts = np.array([len(where) for where in stands], np.int64)
    flat = np.fromiter((at for where in stands for at in where), np.int64, counts.sum())
    begin = counts.cumsum() - counts
    times = counts[runs[:, 0]]
    row = np.repeat(np.arange(len(runs)), times)
    nth = np.arange(len(row)) - np.repeat(times.cumsum() - times, times)
    symbol, start, length, period = runs[row].T
    start = start - first[symbol] + flat[begin[symbol] + nth]
    stop = start + length
    longer = (start > 0) & (apart[start - 1] == apart[start - 1 + period]) | (stop < size) & (apart[np.minimum(stop, size - 1)] == apart[stop - period])
    whole = np.stack([np.zeros_like(start), start, length, period], axis=1)[~longer]
    _, start, length, period = _smallest_periods(whole).T
    order = np.lexsort((period, start))
    start = start[order]
    return start - (np.searchsorted(gaps, start) - 1), length[order], period[order]


def _smallest_periods(runs: np.ndarray) -> np.ndarray:
    """Of rows (symbol, start, length, period) that differ only in the period, the one with the smallest."""
    runs = runs[np.lexsort(runs.T[::-1])]
    return runs[np.any(np.diff(runs[:, :3], axis=0, prepend=-1) != 0, axis=1)]


def _repeated(words: np.ndarray, bounds: np.ndarray, k: int) -> np.ndarray:
    """Marks the words of each row that lie in k consecutive words which the row holds twice.

    A run of 2 * k words or more, and at least two periods, has only such words; so all others are in no run.
    """
    rows = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    marked = np.zeros(len(words) + 1, np.int64)
    if len(words) >= k:
        rolled = mix(rows[: len(words) - k + 1].astype(np.uint64))
        for j in range(k):
            rolled = mix(rolled ^ words[j : len(words) - k + 1 + j].astype(np.uint64)) + np.uint64(j)
        whole = np.flatnonzero(rows[: len(rolled)] == rows[k - 1 :])
        order = whole[np.argsort(rolled[whole])]
        same = np.flatnonzero(rolled[order[1:]] == rolled[order[:-1]])
        twice = np.unique(np.concatenate([order[same], order[same + 1]]))
        marked[twice] += 1
        np.add.at(marked, twice + k, -1)
    return marked[:-1].cumsum() > 0


def runs_of_rows(words: np.ndarray, bounds: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The runs of each row's words (row i: words[bounds[i]:bounds[i + 1]]): row, start in words, length and period."""
    inside = np.flatnonzero(_repeated(words, bounds, least // 2))
    row = np.searchsorted(bounds, inside, side="right") - 1
    breaks = np.flatnonzero((np.diff(inside, prepend=-2) > 1) | (np.diff(row, prepend=-1) > 0))
    start, length, period = find_runs(words[inside], np.append(breaks, len(inside)), least)
    start = inside[start]
    return np.searchsorted(bounds, start, side="right") - 1, start, length, period


def periodic_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """(doc_id, runs, collapsed) for every row: its periodic runs of words, and its text with each of them cut short.

    docs has doc_id (long) and text; other columns are not read. Words are what stands between ASCII white space,
    numbered from 0. A run is a stretch of consecutive words with a smallest period (words that far apart are the
    same) that is at least `least` words (4 or more) and two periods long, and that no neighbouring word extends. `runs` has its
    start, length and period, by start and then period. `collapsed` joins words by single spaces, without those that
    any run holds after its first period. A null or empty text has no runs and an empty `collapsed`. Repeated rows
    give repeated rows, and an empty table none.
    """
    if least < 4:
        raise ValueError("a run needs at least 4 words")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, _ = utf8_parts(batch.column(1))
            texts = pc.ascii_trim_whitespace(pc.fill_null(batch.column(1).cast(pa.large_string()), ""))
            for first, last in row_blocks(offsets):
                lists = pc.ascii_split_whitespace(texts.slice(first, last - first))
                bounds = lists.offsets.to_numpy().astype(np.int64) - lists.offsets[0].as_py()
                words = lists.flatten()
                row, start, length, period = runs_of_rows(words.dictionary_encode().indices.to_numpy(), bounds, least)
                cut = np.zeros(len(words) + 1, np.int64)
                np.add.at(cut, start + period, 1)
                np.add.at(cut, start + length, -1)
                kept = cut[:-1].cumsum() == 0
                left = pa.LargeListArray.from_arrays(np.concatenate([[0], kept.cumsum()])[bounds], words.filter(pa.array(kept)))
                runs = pa.StructArray.from_arrays([pa.array(start - bounds[row]), pa.array(length), pa.array(period)], ["start", "length", "period"])
                runs = pa.ListArray.from_arrays(np.searchsorted(row, np.arange(last - first + 1)).astype(np.int32), runs)
                collapsed = pc.binary_join(left, pa.scalar(" ", pa.large_string())).cast(pa.string())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), runs, collapsed], names=["doc_id", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, f"doc_id long, runs {_RUNS}, collapsed string")
