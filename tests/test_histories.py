"""The ledger of charged passages, the history of stored summaries, and archives of JSON Lines."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows
from roadlens.plans import container_jobs, ledger
from roadlens.schemas import  SUMMARY_COLUMNS, SUMMARY_SCHEMA
from roadlens.sources.containers import load_container, read_json_lines
from roadlens.sources.tables import read_container_files, read_hub_messages


def test_ledger_does_not_depend_on_runs(spark, data_dir, tmp_path):
    records = ledger.message_violations(read_hub_messages(spark, data_dir))
    whole, parts = str(tmp_path / "whole"), str(tmp_path / "parts")
    ledger.charge(records, whole)
    for rest in (2, 0, 1, 0):  # the second part comes twice
        ledger.charge(records.where(F.col("offset") % 3 == rest), parts)
    expected = ledger.read_ledger(spark, whole).collect()
    assert_same_rows(ledger.read_ledger(spark, parts).collect(), expected, ledger.LEDGER_COLUMNS)
    review = ledger.read_review(spark, parts)
    assert review.count() + sum(r.times_sent for r in expected) == records.count()
    assert review.where("timestamp IS NOT NULL AND trim(plate_number) <> ''").isEmpty()
    assert len({(r.plate_number, r.timestamp, r.location) for r in expected}) == len(expected)


def test_ledger_reads_only_the_dates_of_new_records(spark, data_root, tmp_path):
    records = ledger.message_violations(read_hub_messages(spark, f"{data_root}/sf0.001")).where("timestamp IS NOT NULL AND trim(plate_number) <> ''")
    day = records.agg(F.max(F.to_date("timestamp"))).first()[0]
    last, folder = records.where(F.to_date("timestamp") == F.lit(day)), str(tmp_path / "ledger")
    ledger.charge(records.where(F.to_date("timestamp") < F.lit(day)), folder)
    entries = ledger.read_ledger(spark, folder).count()
    stored = list(tmp_path.glob("ledger/messages/event_date=*/*.parquet"))
    assert entries and stored
    for file in stored:
        file.write_bytes(b"not a table")  # deliberately broken: it fails whoever reads it
        (file.parent / f".{file.name}.crc").unlink()
    for new in (last, last, last.limit(0)):
        ledger.charge(new, folder)
    passages = last.select(*ledger.PASSAGE_KEY).distinct().count()
    assert passages and ledger.read_ledger(spark, folder).count() == entries + passages


def test_ledger_takes_the_earliest_message(spark, data_dir):
    rows = ledger.message_violations(read_hub_messages(spark, data_dir)).where("timestamp IS NOT NULL AND trim(plate_number) <> ''").collect()
    first = {}
    for r in sorted(rows, key=lambda r: (r.enqueued_time, r.partition_id, r.offset)):
        first.setdefault((r.plate_number, r.timestamp, r.location), r)
    columns = ledger.LEDGER_COLUMNS[:-1]
    assert_same_rows(ledger.violation_ledger(spark, data_dir).collect(), first.values(), columns)


def test_summary_history_keeps_the_newest_record(spark, data_dir):
    files = read_container_files(spark, data_dir)
    modified = {r.path: r.modified_at for r in files.select("path", "modified_at").collect()}
    stored = {}
    for r in load_container(files, "output", SUMMARY_SCHEMA).collect():
        if r.location is not None and r.window_end is not None:
            stored.setdefault((r.location, r.window_end), []).append(r)
    expected = []
    for rows in stored.values():
        newest = max(modified[r.path] for r in rows)
        best = min((r for r in rows if modified[r.path] == newest), key=lambda r: (r.path, r.ordinal))
        expected.append(best.asDict() | {"versions": len(rows)})
    assert_same_rows(container_jobs.summary_history(spark, data_dir).collect(), expected, [*SUMMARY_COLUMNS, "versions", "path"])


def test_json_lines_framing(spark, tmp_path):
    path = tmp_path / "lines.json"
    path.write_bytes('﻿{"a":1},\r\n\t{"a":\r2} ,, \n[\n{"a":3}]\n{}\n\nnull\n3\n{"a":4'.encode())  # made up for the test
    assert [r.record.replace("\r", "") for r in read_json_lines(spark, str(path)).collect()] == ['{"a":1}', '{"a":2} ', "{}"]
