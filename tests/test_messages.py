"""Hub messages: decoding and quarantine against plain-Python JSON parsing, tolerant
value conversion on hand-made bodies, cleaning, summaries and message encoding."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from conftest import assert_same_rows
from roadlens.plans import passage_jobs
from roadlens.schemas import EVENT_COLUMNS, EVENT_SCHEMA, HUB_MESSAGE_SCHEMA
from roadlens.sources.messages import decode_messages, quarantine_messages

KEY = ["partition_id", "offset"]


# ---- hand-made bodies --------------------------------------------------------------------------

# Made-up message bodies for the test, one per encoding quirk.
BODIES = [
    '{"plate_number": "\\u0635 \\u0636 1234", "speed_kmh": "85", "lane": 2, "is_emergency": 1, '
    '"timestamp": "2026-04-07T22:14:30.808442+02:00", "violations": ["Speed Limit Violation"]}',
    '{"plate_number": "ص ض 1234", "speed_kmh": "fast", "lane": "2", "is_emergency": "true", '
    '"timestamp": "2026-04-07T20:14:30Z", "camera_note": "x", "violations": []}',
    '{"speed_kmh": 250, "timestamp": "2026-04-31T25:61:00", "seatbelt_worn": 0, "traffic_light": null}',
    '{"timestamp": "2026-05-03T13:01:01.2962310Z", "speed_kmh": 7.5, "speed_limit": 80.0}',
    "{}",
    "",
    "   ",
    "null",
    "[]",
    '{"plate_number": "ف ',
    '{"a": 1} trailing',
    "[{\"a\": 1}]",
    "42",
]


@pytest.fixture(scope="module")
def hand_made(spark):
    now = dt.datetime(2026, 4, 7, 20, 0, 0)
    return spark.createDataFrame([(0, i, now, b) for i, b in enumerate(BODIES)], HUB_MESSAGE_SCHEMA)


def test_hand_made_bodies(hand_made):
    rows = {r.offset: r for r in decode_messages(hand_made).collect()}
    assert sorted(rows) == [0, 1, 2, 3, 4]
    first, second, third, fourth = rows[0], rows[1], rows[2], rows[3]
    assert first.plate_number == second.plate_number == "ص ض 1234"
    assert first.speed_kmh == 85.0 and second.speed_kmh is None
    assert first.lane == second.lane == 2
    assert first.is_emergency is True and second.is_emergency is True
    assert first.timestamp == dt.datetime(2026, 4, 7, 20, 14, 30, 808442)
    assert second.timestamp == dt.datetime(2026, 4, 7, 20, 14, 30)
    assert first.violations == ["Speed Limit Violation"] and second.violations == []
    assert third.timestamp is None and third.speed_kmh == 250.0 and third.seatbelt_worn is False
    assert fourth.timestamp == dt.datetime(2026, 5, 3, 13, 1, 1, 296231) and fourth.speed_limit == 80
    assert all(getattr(rows[4], c) is None for c in EVENT_SCHEMA.fieldNames())
    quarantined = sorted(r.offset for r in quarantine_messages(hand_made).collect())
    assert quarantined == list(range(5, len(BODIES)))


# ---- encoding ----------------------------------------------------------------------------------

def test_producer_messages_round_trip(spark, data_dir):
    messages = passage_jobs.passage_message_producer(spark, data_dir)
    assert messages.columns == ["value"]
    judged = passage_jobs.enrich_passages(spark, data_dir)
    assert messages.count() == judged.count()
    # Law: decoding the messages with the event schema gives back the judged passages.
    as_hub = messages.select(
        F.lit(0).alias("partition_id"), F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("enqueued_time"), F.col("value").alias("body"),
    )
    back = decode_messages(as_hub).select(*EVENT_COLUMNS)
    assert_same_rows(back.collect(), judged.collect(), EVENT_COLUMNS)
    sample = json.loads(messages.first().value)
    assert set(sample) == set(EVENT_COLUMNS)
    assert sample["timestamp"] is None or sample["timestamp"][-6:] in ("+02:00", "+03:00")
    assert sample["timestamp"] is None or len(sample["timestamp"].split(".")[1]) == 12


TIME_TEXTS = [
    "2026-04-07T22:14:30+02:00", "2026-04-07T22:14:30z", "2026-04-07 22:14:30Z", " 2026-04-07T22:14:30Z ",
    "2026-04-07T22:14:30.1Z", "2026-04-07T22:14:30.123456789+02:00", "2026-04-07T22:14:30-05:30",
    "2026-04-07T22:14:30+0200", "2026-04-07T22:14:30", "2026-04-07", "2026-04-31T25:61:00Z", "yesterday", None,
]


def test_a_message_folder_is_smaller_than_its_messages(spark, data_root):
    messages = passage_jobs.passage_message_producer(spark, f"{data_root}/sf0.001")
    size = messages.select(F.sum(F.octet_length("value"))).first()[0]
    stored = messages.select("_metadata.file_path", "_metadata.file_size").distinct().agg(F.sum("file_size")).first()[0]
    assert stored < size / 8
