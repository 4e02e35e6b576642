"""Accidents, cloned plates, camera health and the traffic forecast, on small rows made up here and on the test tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows
from roadlens.operators.forecast import hourly_forecast
from roadlens.operators.health import exact_percentile
from roadlens.operators.incidents import accident_log, cloned_plates
from roadlens.plans import passage_jobs

UTC = dt.timezone.utc


def _at(hour, minute=0, second=0, micros=0, day=10):
    return dt.datetime(2026, 4, day, hour, minute, second, micros, tzinfo=UTC)


def test_accident_ends_after_a_gap(spark):
    rows = [
        ("A", _at(23, 50), 2, True),
        ("A", _at(0, 5, day=11), None, True),  # exactly 15 minutes later, on the next day
        ("A", _at(0, 5, day=11), 1, True),
        ("A", _at(0, 20, 0, 1, day=11), 3, True),  # a microsecond too late
        ("A", _at(0, 10, day=11), 9, False),
        ("B", _at(0, 5, day=11), None, True),
        (None, _at(1), 1, True),
        ("B", None, 1, True),
        ("B", _at(9), 1, None),
    ]
    found = accident_log(spark.createDataFrame(rows, "location string, timestamp timestamp, lane int, accident_in_lane boolean"))
    expected = [
        {"location": "A", "started_at": _at(23, 50), "ended_at": _at(0, 5, day=11), "reports": 3, "lanes": [1, 2]},
        {"location": "A", "started_at": _at(0, 20, 0, 1, day=11), "ended_at": _at(0, 20, 0, 1, day=11), "reports": 1, "lanes": [3]},
        {"location": "B", "started_at": _at(0, 5, day=11), "ended_at": _at(0, 5, day=11), "reports": 1, "lanes": []},
    ]
    local = [r.asDict() | {c: r[c].astimezone(UTC) for c in ("started_at", "ended_at")} for r in found.collect()]
    assert_same_rows(local, expected, list(expected[0]))


def test_long_accident_stays_whole(spark):
    rows = [("A", _at(0) + dt.timedelta(minutes=15 * i), 1, True) for i in range(300)]
    found = accident_log(spark.createDataFrame(rows, "location string, timestamp timestamp, lane int, accident_in_lane boolean")).collect()
    assert [r.reports for r in found] == [300]


def test_cloned_plates_within_a_minute(spark):
    rows = [
        ("أ ب ت ١٢٣٤", _at(8, 0, 30), "Main"),
        ("أبت 1234 ", _at(8, 1, 30), "Side"),  # exactly a minute later
        ("أبت 1234 ", _at(8, 1, 30), "Side"),
        ("أبت1234", _at(8, 1, 31), " M A IN"),  # the first place again, and close to the second
        ("ab 1", _at(9), "Side"),
        ("AB1", _at(9), "Main"),
        (" ", _at(9), "Main"),
        ("  ", _at(9), "Side"),
        ("AB1", _at(9), " "),
        ("AB1", None, "Side"),
        (None, _at(9), "Side"),
    ]
    found = cloned_plates(spark.createDataFrame(rows, "plate_number string, timestamp timestamp, location string")).collect()
    assert sorted((r.plate, r.first_location, r.second_location) for r in found) == [
        ("AB1", "Main", "Side"),
        ("أبت1234", "Main", "Side"),
        ("أبت1234", "Side", " M A IN"),
    ]


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_percentile_is_an_occurring_value(spark, width):
    values = [("a", i * i % 101 - 30) for i in range(200)] + [("b", 5)] * 3 + [("c", None)] + [("d", i) for i in range(20)]
    found = exact_percentile(spark.createDataFrame(values, "k string, v long"), "k", "v", 95, width)
    groups = defaultdict(list)
    for key, value in values:
        if value is not None:
            groups[key].append(value)
    expected = {k: sorted(v)[-(-95 * len(v) // 100) - 1] for k, v in groups.items()}
    assert {r.k: r.v for r in found.collect()} == expected


def test_forecast_beats_last_week(spark, data_dir):
    rows = passage_jobs.traffic_forecast(spark, data_dir).collect()
    last_week = defaultdict(int)
    for r in passage_jobs.clean_passages(spark, data_dir).where("timestamp IS NOT NULL").select("location", F.date_trunc("hour", "timestamp").alias("hour")).collect():
        last_week[r.location, r.hour + dt.timedelta(days=7)] += 1
    assert len(rows) == 168 * len({r.location for r in rows})
    own = sum((r.predicted_vehicles - r.actual_vehicles) ** 2 for r in rows)
    assert own <= 0.8 * sum((last_week[r.location, r.hour_start] - r.actual_vehicles) ** 2 for r in rows)


def test_forecast_sees_nothing_of_its_week(spark):
    start = _at(0, day=13)
    past = [("A", _at(5, 59, day=6)), ("A", _at(6, day=6))]
    later = [("A", start + dt.timedelta(hours=5)), ("new", start)]
    frames = [spark.createDataFrame(rows, "location string, timestamp timestamp") for rows in (past, past + later)]
    found = [{r.hour_start: r for r in hourly_forecast(f, _at(0, day=6), start).collect()} for f in frames]
    assert len(found[0]) == len(found[1]) == 168
    assert all(found[0][h].predicted_vehicles == found[1][h].predicted_vehicles for h in found[0])
    assert sum(r.actual_vehicles for r in found[1].values()) == 1
    assert sum(r.predicted_vehicles for r in found[0].values()) == pytest.approx(2)
    with pytest.raises(ValueError):
        hourly_forecast(frames[0], _at(1, day=6), start)
