"""Enforcement rules over passages: compared with the plain-Python rules, and on
hand-built rows that sit exactly on each threshold."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from roadlens.operators.rules import enrich, signal_phase, with_calendar
from roadlens.schemas import  PASSAGE_SCHEMA


RULE_JOBS = {
    "vehicle_class": ["is_emergency"],
    "calendar_flags": ["is_weekend", "is_rush_hour"],
    "red_light_violations": ["crossed_on_red"],
    "yellow_light_violations": ["yellow_light_violation"],
    "speed_violations": ["speed_violation"],
    "seatbelt_violations": ["seatbelt_violation"],
    "reckless_driving": ["reckless_driving_anomaly"],
    "sensor_anomalies": ["anomaly_speed", "anomaly_lane"],
}


# ---- boundary rows ---------------------------------------------------------------------------------

def _at(hms: str, micro: int = 0) -> dt.datetime:
    h, m, s = map(int, hms.split(":"))
    return dt.datetime(2024, 1, 8, h, m, s, micro)


# (time, plate, vehicle, speed, light, lane, belt worn, accident, pedestrians, expected offences, clean)
BOUNDARY = [
    (_at("14:00:10"), "A", "Car", 80.0, "Green", 1, True, False, False, [], True),
    (_at("14:00:20"), "A", "Car", 81.0, "Green", 1, True, False, False, ["Speed Limit Violation"], True),
    (_at("14:00:50"), "B", "Car", 5.0, "Red", 2, True, False, False, [], True),
    (_at("14:01:00"), "C", "Bus", 6.0, "Red", 2, True, False, False, ["Red Light Violation"], True),
    (_at("14:01:25"), "D", "Car", 29.0, "Yellow", 3, True, False, False, [], True),
    (_at("14:01:26"), "E", "Car", 30.0, "Yellow", 3, True, False, False, ["Unsafe Yellow Crossing"], True),
    (_at("14:02:20"), "F", "Car", 90.0, "Red", 1, False, False, False,
     ["Red Light Violation", "Speed Limit Violation", "Seatbelt Violation"], True),
    (_at("14:02:30"), "G", "Car", 15.0, "Red", 1, True, False, True, [], True),
    (_at("14:02:40"), "H", "Ambulance", 120.0, "Red", 2, False, False, False, ["Reckless Driving (Anomaly)"], True),
    (_at("14:03:10"), "I", "Motorcycle", 70.0, "Green", 8, False, False, False, [], True),
    (_at("14:05:00"), "J", "Car", 250.0, "Green", 1, True, False, False, [], True),
    (_at("14:05:00", 1), "K", "Car", 0.0, "Red", 1, False, True, False, ["Seatbelt Violation"], True),
    (_at("14:06:10"), "L", "Car", 199.0, "Green", 1, True, False, False, ["Speed Limit Violation"], True),
    (_at("14:06:20"), "M", "Car", 200.0, "Green", 1, True, False, False, [], True),
    (_at("14:06:30"), "N", "Car", 300.0, "Green", 1, True, False, False, ["Reckless Driving (Anomaly)"], False),
    (_at("14:06:35"), "O", "Car", -20.0, "Green", 1, True, False, False, [], False),
    (_at("14:06:40"), "P", "Car", 95.0, "Green", None, True, False, False, ["Speed Limit Violation"], False),
    (_at("14:06:42"), "Q", "Car", 60.0, None, 1, True, False, False, [], False),
    (_at("14:07:00"), "R", "Car", 40.0, "Red", 1, True, True, False, [], True),
]


@pytest.fixture(scope="module")
def boundary(spark):
    rows = [
        (plate, ts, "Site 0", vehicle, 0.0, speed, 80, lane, light, accident, pedestrians, worn, False)
        for ts, plate, vehicle, speed, light, lane, worn, accident, pedestrians, _, _ in BOUNDARY
    ]
    return spark.createDataFrame(rows, PASSAGE_SCHEMA)


def test_boundary_offences(boundary):
    judged = {r.plate_number + str(r.timestamp): r for r in enrich(boundary).collect()}
    for ts, plate, *_, offences, _ in BOUNDARY:
        assert judged[plate + str(ts)].violations == offences, plate


def test_signal_phase_offsets(spark):
    start = dt.datetime(2024, 1, 8, 14, 0, 0)
    offsets = [0, 44, 45, 84, 85, 89, 90]
    df = spark.createDataFrame([(start + dt.timedelta(seconds=s),) for s in offsets], "timestamp timestamp")
    phases = [r.p for r in df.select(signal_phase(F.col("timestamp")).alias("p")).orderBy("timestamp").collect()]
    assert phases == ["Green", "Green", "Red", "Red", "Yellow", "Yellow", "Green"]


def test_calendar_follows_local_daylight_saving(spark):
    times = [
        dt.datetime(2024, 1, 8, 13, 59, 59), dt.datetime(2024, 1, 8, 14, 0, 0),   # winter: rush from 14:00 UTC
        dt.datetime(2024, 7, 8, 12, 59, 59), dt.datetime(2024, 7, 8, 13, 0, 0),   # summer: rush from 13:00 UTC
        dt.datetime(2024, 1, 4, 21, 59, 59), dt.datetime(2024, 1, 4, 22, 0, 0),   # weekend from Thursday 22:00 UTC
    ]
    df = spark.createDataFrame([(t,) for t in times] + [(None,)], "timestamp timestamp")
    got = [(r.is_weekend, r.is_rush_hour) for r in with_calendar(df).collect()]
    assert got == [(False, False), (False, True), (False, False), (False, True), (False, False), (True, False),
                   (False, False)]


def test_calendar_fields_ignore_the_session_time_zone(spark):
    from roadlens.functions.time import local_date, utc_date

    df = spark.createDataFrame([(dt.datetime(2024, 1, 4, 22, 30),)], "timestamp timestamp")
    before = with_calendar(df).select(
        "is_weekend", "is_rush_hour", local_date(F.col("timestamp"), "Africa/Cairo").alias("d"), utc_date(F.col("timestamp")).alias("u")
    ).collect()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = with_calendar(df).select(
            "is_weekend", "is_rush_hour", local_date(F.col("timestamp"), "Africa/Cairo").alias("d"), utc_date(F.col("timestamp")).alias("u")
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
    assert (after[0].d, after[0].u) == (dt.date(2024, 1, 5), dt.date(2024, 1, 4))
