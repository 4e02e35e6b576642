"""Vehicles that keep driving together: the largest groups of plates that meet on several days.

Plates meet when they are read at one location in one minute. The search has two halves. Pairs that meet often enough
are counted between blocks of plates. Then each plate's groups are put together from its pairs alone, in a task that sees
no other plate's.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.operators.incidents import plain_plate

_MINUTES_PER_DAY = 1440
_PLACE = ["location", "minute"]
#: Blocks that the plates are dealt to. Each reading is sent once for each block; two blocks have to fit into a task.
_BLOCKS = 12
#: The low bits of a place's code are a hash, those above them its date.
_HASH_BITS = 40
#: Common readings that are looked at together, unless a single plate has more.
_AT_ONCE = 4_000_000


def places(reads: DataFrame) -> DataFrame:
    """(plate, location, minute, code): where and when each plate was read. Different places of a date seldom share a code."""
    seen = (
        reads.select(plain_plate(F.col("plate_number")).alias("plate"), "location", F.floor(F.unix_seconds("timestamp") / 60).alias("minute"))
        .where("plate != '' AND location IS NOT NULL AND minute IS NOT NULL")
        .distinct()
    )
    hashed = F.xxhash64(*_PLACE).bitwiseAND(F.lit((1 << _HASH_BITS) - 1))
    return seen.withColumn("code", F.shiftleft(F.floor(F.col("minute") / _MINUTES_PER_DAY), _HASH_BITS).bitwiseOR(hashed))


def common_codes(codes: list[np.ndarray], plates: list[np.ndarray], days: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Plates of two blocks that share codes of at least `days` dates: plate of the first, of the second, and each common code.

    `codes` and `plates` have an array for each block, with an entry for each reading; those of a plate stand together.
    """
    order = np.argsort(codes[1], kind="stable")
    sought, owners = codes[1][order], plates[1][order]
    low = np.searchsorted(sought, codes[0], "left")
    shared = np.searchsorted(sought, codes[0], "right") - low
    low, mine, theirs, shared = low[shared > 0], codes[0][shared > 0], plates[0][shared > 0], shared[shared > 0]
    if not len(mine):
        return
    # Whole plates are taken together, as many as stay below the limit.
    starts = np.flatnonzero(np.r_[True, theirs[1:] != theirs[:-1]])
    before = np.r_[0, np.cumsum(shared)]
    ends, width = np.r_[starts[1:], len(mine)], int(owners.max()) + 1
    begin = 0
    while begin < len(mine):
        fitting = ends[(ends > begin) & (before[ends] <= before[begin] + _AT_ONCE)]
        end = fitting[-1] if len(fitting) else ends[np.searchsorted(ends, begin, "right")]
        n = shared[begin:end]
        at = np.repeat(low[begin:end] - (before[begin:end] - before[begin]), n) + np.arange(before[end] - before[begin])
        pair, code = np.repeat(theirs[begin:end], n) * width + owners[at], np.repeat(mine[begin:end], n)
        dates, date = np.unique(code >> _HASH_BITS, return_inverse=True)
        met, on = np.unique(np.unique(pair * len(dates) + date) // len(dates), return_counts=True)
        often = np.isin(pair, met[on >= days])
        yield pair[often] // width, pair[often] % width, code[often]
        begin = end


def pairs_of_blocks(seen: DataFrame, days: int) -> DataFrame:
    """Pairs of plates with common codes on at least `days` dates: plate, partner, code (a row for each common one).

    `plate` is the one of the two with fewer readings, so a plate that is read everywhere is a partner and seldom leads.

    Plates that meet are many more than those that do so again and again, and their number grows with the square of the
    traffic. So they are never sent anywhere: each two blocks of plates come together in a task, which counts their pairs.
    """

    def search(key: tuple[pa.Scalar, ...], plates: pa.Table) -> pa.Table:
        plates = plates.sort_by([("n", "ascending"), ("plate", "ascending")])
        names, blocks = plates.column("plate"), plates.column("block").to_numpy()
        codes = np.concatenate([chunk.flatten().to_numpy() for chunk in plates.column("codes").chunks])
        owner = np.repeat(np.arange(len(blocks)), plates.column("n").to_numpy())
        sides = [blocks[owner] == block for block in divmod(key[0].as_py(), _BLOCKS)]
        found = [np.empty((3, 0), np.int64)]
        for one, other, code in common_codes([codes[side] for side in sides], [owner[side] for side in sides], days):
            # Within a single block each pair comes twice, and each plate meets itself.
            once = (one < other) | (blocks[one] != blocks[other])
            found.append(np.stack([np.minimum(one, other)[once], np.maximum(one, other)[once], code[once]]))
        first, second, code = np.concatenate(found, axis=1)
        return pa.table({"plate": names.take(pa.array(first)), "partner": names.take(pa.array(second)), "code": code})

    dates = F.array_distinct(F.transform("codes", lambda code: F.shiftright(code, _HASH_BITS)))
    regular = seen.groupBy("plate").agg(F.collect_list("code").alias("codes")).where(F.size(dates) >= days)
    block = F.pmod(F.xxhash64("plate"), F.lit(_BLOCKS))
    both = F.transform(F.sequence(F.lit(0), F.lit(_BLOCKS - 1)), lambda other: F.least("block", other) * _BLOCKS + F.greatest("block", other))
    dealt = regular.select("plate", "codes", F.size("codes").cast("long").alias("n"), block.alias("block")).withColumn("blocks", F.explode(both))
    return dealt.groupBy("blocks").applyInArrow(search, "plate string, partner string, code long")


def regular_pairs(seen: DataFrame, days: int) -> DataFrame:
    """Pairs of plates that meet on at least `days` dates: plate, partner, meetings (minute and location of each)."""
    # Codes only narrow the search: the places themselves decide.
    common = pairs_of_blocks(seen, days).join(seen, ["plate", "code"]).join(seen.select(F.col("plate").alias("partner"), *_PLACE), ["partner", *_PLACE])
    dates = F.array_distinct(F.transform("meetings", lambda m: F.floor(m.minute / _MINUTES_PER_DAY)))
    return common.groupBy("plate", "partner").agg(F.collect_set(F.struct("minute", "location")).alias("meetings")).where(F.size(dates) >= days)


def largest_sets(met: dict[str, int], dates: list[int], days: int) -> Iterator[tuple[list[str], int]]:
    """The sets of partners that are all present on at least `days` dates and can't take in another one.

    `met` has each partner's meetings and `dates` each date's, as bits of a number. Gives each set with its common meetings.
    """

    def often(common: int) -> bool:
        return sum(1 for date in dates if common & date) >= days

    # The partners taken, their common meetings (-1: all), those that may join, and those whose sets are done.
    todo: list[tuple[list[str], int, list[str], list[str]]] = [([], -1, sorted(met), [])]
    while todo:
        taken, common, free, done = todo.pop()
        free = [p for p in free if often(common & met[p])]
        done = [p for p in done if often(common & met[p])]
        everybody = common
        for p in free:
            everybody &= met[p]
        if often(everybody):
            # All that may join can do so at once: no smaller set counts.
            if (taken or free) and not any(often(everybody & met[p]) for p in done):
                yield taken + free, everybody
            continue
        always = [p for p in free if common & ~met[p] == 0]
        if any(common & ~met[p] == 0 for p in done):
            continue
        free = [p for p in free if common & ~met[p]]
        todo += [(taken + always + [p], common & met[p], free[i + 1 :], done + free[:i]) for i, p in enumerate(free)]


def groups_by_plate(pairs: DataFrame, days: int) -> DataFrame:
    """Each plate's largest groups with its partners: plate, plates, days, meetings, first_minute."""

    def search(pairs_of_plate: pa.Table) -> pa.Table:
        plate = pairs_of_plate.column("plate")[0].as_py()
        numbers: dict[tuple[int, str], int] = {}
        met, by_date = {}, {}
        for partner, meetings in zip(pairs_of_plate.column("partner").to_pylist(), pairs_of_plate.column("meetings").to_pylist()):
            bits = 0
            for m in meetings:
                bit = 1 << numbers.setdefault((m["minute"], m["location"]), len(numbers))
                bits |= bit
                by_date[m["minute"] // _MINUTES_PER_DAY] = by_date.get(m["minute"] // _MINUTES_PER_DAY, 0) | bit
            met[partner] = bits
        found = []
        for partners, common in largest_sets(met, list(by_date.values()), days):
            first = min(minute for (minute, _), i in numbers.items() if common >> i & 1)
            on = sum(1 for date in by_date.values() if common & date)
            found.append({"plate": plate, "plates": sorted([plate, *partners]), "days": on, "meetings": common.bit_count(), "first_minute": first})
        return pa.Table.from_pylist(found, pa.schema([("plate", pa.string()), ("plates", pa.list_(pa.string())), ("days", pa.int64()), ("meetings", pa.int64()), ("first_minute", pa.int64())]))

    return pairs.groupBy("plate").applyInArrow(search, "plate string, plates array<string>, days long, meetings long, first_minute long")


def convoy_candidates(reads: DataFrame, days: int = 4) -> DataFrame:
    """All convoys, and some of their parts: see `whole_convoys`.

    Readings without a plate, time or location are left out. Repeated readings change nothing. Plates compare as in
    `plain_plate`, locations exactly; minutes and dates are those of UTC.
    """
    if days < 1:
        raise ValueError("a convoy has to meet on one day at least")
    return groups_by_plate(regular_pairs(places(reads), days), days)


def whole_convoys(candidates: DataFrame) -> DataFrame:
    """The candidates that are not part of a larger one: plates (joined by spaces), size, days, meetings, first_met.

    A plate's groups hold only partners with more readings than its own, so a group may be the rest of another plate's.
    That larger group names the plate too, and is found by it.
    """
    larger = candidates.select(F.explode("plates").alias("plate"), F.col("plates").alias("group")).alias("larger")
    own = candidates.alias("own")
    part = (F.size("group") > F.size("own.plates")) & (F.size(F.array_except("own.plates", "group")) == 0)
    return own.join(larger, (F.col("own.plate") == F.col("larger.plate")) & part, "left_anti").select(
        F.array_join("plates", " ").alias("plates"), F.size("plates").alias("size"), "days", "meetings", F.timestamp_seconds(F.col("first_minute") * 60).alias("first_met")
    )
