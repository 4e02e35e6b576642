"""Convoys against plain Python, which intersects meetings until nothing new appears."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from conftest import assert_same_rows
from roadlens.operators import convoys
from roadlens.operators.convoys import convoy_candidates, largest_sets, whole_convoys
from roadlens.plans import route_jobs
from roadlens.sources.tables import read_table

UTC = dt.timezone.utc
COLUMNS = ["plates", "size", "days", "meetings", "first_met"]
READS = "read_id long, plate_number string, timestamp timestamp, location string"


def plain(plate):
    return re.sub(r"\s", "", plate or "").upper().translate(str.maketrans("٠١٢٣٤٥٦٧٨٩", "0123456789"))


def plain_convoys(rows, days=4):
    meetings = defaultdict(set)
    for r in rows:
        if plain(r.plate_number) and r.timestamp and r.location is not None:
            minute = r.timestamp.replace(tzinfo=UTC, second=0, microsecond=0)
            meetings[minute, r.location].add(plain(r.plate_number))
    together = {frozenset(x) for x in meetings.values() if len(x) > 1}
    # A largest group is what some meetings on different dates have in common.
    found = set(together)
    for _ in range(days - 1):
        found |= {a & b for a in found for b in together if len(a & b) > 1}

    def common(group):
        return [minute for (minute, _), plates in meetings.items() if group <= plates]

    often = [g for g in found if len({m.date() for m in common(g)}) >= days]
    for group in often:
        if not any(group < other for other in often):
            at = common(group)
            yield {"plates": " ".join(sorted(group)), "size": len(group), "days": len({m.date() for m in at}), "meetings": len(at), "first_met": min(at)}


def test_convoys_of_the_tables(spark, data_dir):
    expected = list(plain_convoys(read_table(spark, data_dir, "route_reads").collect()))
    assert expected
    assert_same_rows(route_jobs.convoys(spark, data_dir).collect(), expected, COLUMNS)


def reads_of(spark, meetings):
    """Made-up readings: (day, minute, location, plates) for each meeting."""
    start = dt.datetime(2026, 4, 6, tzinfo=UTC)
    rows = [(p, start + dt.timedelta(days=day, minutes=minute, seconds=i % 60), at) for day, minute, at, plates in meetings for i, p in enumerate(plates)]
    return spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], READS)


def test_convoys_that_share_plates_and_days(spark):
    meetings = [(d, 5, "L", "ABCD") for d in range(4)] + [(d, 9, "M", "ABE") for d in range(3, 8)] + [(d, 9, "m", "EF") for d in range(3)]
    meetings += [(d, 7, "crowd", [f"P{i}" for i in range(300)] + ["A", "E"]) for d in range(3)]  # three days are too few
    meetings += [(8, m, "L", "XY") for m in range(9)]  # one day with many meetings
    meetings += [(0, 1439, "L", "UV"), (1, 0, "L", "UV"), (2, 0, "L", "U v".split()), (3, 0, "L", [" u", "v "]), (3, 0, "L", ["", None])]
    reads = reads_of(spark, meetings)
    found = whole_convoys(convoy_candidates(reads.union(reads))).collect()
    assert {(r.plates, r.days, r.meetings) for r in found} == {("A B C D", 4, 4), ("A B E", 5, 5), ("U V", 4, 4)}
    assert_same_rows(found, plain_convoys(reads.collect()), COLUMNS)
    assert whole_convoys(convoy_candidates(reads.limit(0))).collect() == []


def test_a_long_column_of_vehicles_is_one_convoy(spark):
    plates = [f"P{i:03}" for i in range(120)]
    found = whole_convoys(convoy_candidates(reads_of(spark, [(d, 3, "L", plates) for d in range(5)]))).collect()
    assert [(r.plates, r.size, r.days) for r in found] == [(" ".join(plates), 120, 5)]


def test_only_pairs_that_meet_often_leave_their_blocks(spark):
    meetings = [(d, 7, "crowd", [f"P{i}" for i in range(200)]) for d in range(3)] + [(5, 8, "L", ["P3", "P4"]), (6, 8, "L", ["P3", "P5"])]
    meetings += [(d, 9, f"alone {i}", [f"P{i}"]) for d in range(3, 5) for i in range(200)]
    sent = convoys.pairs_of_blocks(convoys.places(reads_of(spark, meetings)), 4).collect()
    assert len(sent) == 8 and {frozenset((r.plate, r.partner)) for r in sent} == {frozenset(("P3", "P4")), frozenset(("P3", "P5"))}


def test_common_codes_in_any_portions(monkeypatch):
    random = np.random.default_rng(5)
    for limit in (1, 7, 50, 10_000):
        monkeypatch.setattr(convoys, "_AT_ONCE", limit)
        read = [{p: {(int(day) << 40) + int(at) for day, at in random.integers(0, (5, 4), (9, 2))} for p in range(12)} for _ in range(2)]
        codes = [np.array([code for p in side for code in side[p]]) for side in read]
        plates = [np.array([p for p in side for _ in side[p]]) for side in read]
        found = [row for part in convoys.common_codes(codes, plates, 3) for row in zip(*(column.tolist() for column in part))]
        common = {(p, q): read[0][p] & read[1][q] for p in read[0] for q in read[1]}
        expected = [(*pair, code) for pair, both in common.items() if len({code >> 40 for code in both}) >= 3 for code in both]
        assert expected and sorted(found) == sorted(expected)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 4), st.integers(0, 1), st.sampled_from("LM"), st.sets(st.sampled_from("ABCDEFG"), min_size=1)), min_size=6, max_size=24))
def test_any_meetings(spark, meetings):
    reads = reads_of(spark, meetings)
    assert_same_rows(whole_convoys(convoy_candidates(reads, 3)).collect(), plain_convoys(reads.collect(), 3), COLUMNS)


@given(st.lists(st.integers(0, 1023), min_size=1, max_size=7), st.integers(1, 4))
def test_largest_sets(presence, days):
    met, dates = dict(zip("ABCDEFG", presence)), [0b11 << i for i in range(0, 10, 2)]

    def often(partners):
        common = -1
        for p in partners:
            common &= met[p]
        return sum(1 for d in dates if common & d) >= days

    sets = [{p for i, p in enumerate(met) if n >> i & 1} for n in range(1, 2 ** len(met))]
    expected = [s for s in sets if often(s) and not any(s < t and often(t) for t in sets)]
    found = [set(partners) for partners, _ in largest_sets(met, dates, days)]
    assert len(found) == len(expected) and all(s in expected for s in found)
