"""Structured Streaming: replay file by file, late rows, restart from a checkpoint,
and stream results equal to the batch results."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from conftest import assert_same_rows
from roadlens.plans import passage_jobs
from roadlens.schemas import PASSAGE_SCHEMA, RECORD_COLUMNS, SUMMARY_COLUMNS

# Made-up passages, one list per file; each file is one micro-batch.
REPLAY = [
    [("14:01", "A"), ("14:02", "A"), ("14:05", "B"), ("14:06", "C")],
    [("14:20", "D")],
    [("14:21", "D")],
    [("14:03", "Z"), ("14:40", "E")],
]


def _passage(hm: str, plate: str, speed: float = 50.0) -> dict:
    h, m = map(int, hm.split(":"))
    return {
        "plate_number": plate, "timestamp": dt.datetime(2024, 1, 8, h, m, tzinfo=dt.timezone.utc),
        "location": "Site 0", "vehicle_type": "Car", "weight_tons": 0.0, "speed_kmh": speed, "speed_limit": 80,
        "lane": 1, "traffic_light": "Red", "accident_in_lane": False, "pedestrians_crossing": False,
        "seatbelt_worn": True, "anomaly_detected": False,
    }


def _arrow_schema():
    return pa.schema([
        ("plate_number", pa.string()), ("timestamp", pa.timestamp("us", tz="UTC")), ("location", pa.string()),
        ("vehicle_type", pa.string()), ("weight_tons", pa.float64()), ("speed_kmh", pa.float64()),
        ("speed_limit", pa.int32()), ("lane", pa.int32()), ("traffic_light", pa.string()),
        ("accident_in_lane", pa.bool_()), ("pedestrians_crossing", pa.bool_()), ("seatbelt_worn", pa.bool_()),
        ("anomaly_detected", pa.bool_()),
    ])


def _write_file(folder, index: int, rows: list[dict]) -> None:
    path = os.path.join(folder, f"part-{index:03d}.parquet")
    pq.write_table(pa.Table.from_pylist(rows, schema=_arrow_schema()), path)
    stamp = 1_700_000_000 + index * 10
    os.utime(path, (stamp, stamp))


def _final_watermark(cleaned):
    newest = cleaned.agg(F.max("timestamp")).first()[0]
    return newest - dt.timedelta(minutes=1)


def test_backfill_rerun_replaces_rows(spark, data_root):
    from roadlens.plans import backfill

    data_dir = f"{data_root}/sf0.001"
    first = backfill.enforcement_backfill(spark, data_dir)
    expected = passage_jobs.violation_records_from_passages(spark, data_dir).collect()
    assert_same_rows(first.collect(), expected, RECORD_COLUMNS)
    again = backfill.enforcement_backfill(spark, data_dir)
    assert_same_rows(again.collect(), expected, RECORD_COLUMNS)
    summaries = backfill.backfill_summaries(spark, data_dir)
    assert_same_rows(summaries.collect(), passage_jobs.traffic_summary_from_passages(spark, data_dir).collect(), SUMMARY_COLUMNS)



def test_backfill_of_a_date_redoes_it_and_keeps_the_others(spark, data_root, tmp_path):
    import datetime as dt

    from roadlens.plans.backfill import run_backfill
    from roadlens.sources.tables import read_passages

    passages = read_passages(spark, f"{data_root}/sf0.001").where(F.col("timestamp").isNotNull())
    paths = [str(tmp_path / "v"), str(tmp_path / "s")]
    run_backfill(passages, *paths)
    before = [spark.read.parquet(p).collect() for p in paths]
    run_backfill(passages, *paths, dates=[dt.date(2026, 4, 10)])
    for path, rows in zip(paths, before):
        assert_same_rows(spark.read.parquet(path).collect(), rows, rows[0].asDict())
        assert all(len(list(day.glob("part-*"))) == 1 for day in (tmp_path / path).glob("event_date=*"))
    # Without passages the redone date is empty in what is written, and the others stay.
    run_backfill(passages.where("speed_kmh < 0"), *paths, dates=[dt.date(2026, 4, 11)])
    assert spark.read.parquet(paths[0]).count() == len(before[0])


def test_backfill_without_tickets_has_no_rows(spark, tmp_path):
    from roadlens.plans.backfill import enforcement_backfill
    from roadlens.schemas import PASSAGE_SCHEMA

    spark.createDataFrame([], PASSAGE_SCHEMA).write.parquet(str(tmp_path / "passages.parquet"))
    assert enforcement_backfill(spark, str(tmp_path)).collect() == []
