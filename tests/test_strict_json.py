"""What is valid JSON and what is a number, in files and in messages. All texts are made up for the test."""

from __future__ import annotations

import json
import time

import pytest
from roadlens.functions.lenient import to_double, to_int
from roadlens.sources.containers import json_records, list_container, load_snapshot, read_json_lines
from roadlens.sources.messages import decode_messages, quarantine_messages

FILES = [
    '[{"a":1,"a":2},{"b":3}]',
    "{'a':1}\n{\"b\":2}",
    '[{"a":"x\ty"},\n{"b":1}\n]',
    '[1,"{\\"c\\":1}",{"d":[1,{"e":null}]},null]',
    '[1,{"a":1,"a":2}]',
    '{"a":NaN}\n{"b":1},,\n{"c":1}, ,',
    '{"a":1} {"b":2}',
    "[]",
    '[null,{"a":"}"}]',
    '["{\\"a\\":1}",{"b":1,"b":2}]',
    '["{\\"a\\":1}","{",{"b":"\\\\"},"\\\\",{},[{"c":1}]]',
    '"{}"',
    '{"a":1},{"b":2}]',
]


def test_json_lines_of_a_large_file(spark, tmp_path):
    lines = [b'\xef\xbb\xbf{"a":1}', b'\xef\xbb\xbf{"a":2}', b' {"a":3} ,,\r', b'{"a":4}]', b"[", b'{"a":5}']
    (tmp_path / "part.jsonl").write_bytes(b"\n".join(lines))
    assert [json.loads(r.record) for r in read_json_lines(spark, str(tmp_path)).collect()] == [{"a": 1}, {"a": 3}, {"a": 5}]


def test_trimming_takes_linear_time(spark):
    body = '{"a":"' + (" " * 200_000 + "," * 200_000) * 5 + '"}'
    files = spark.createDataFrame([("p", bytearray(f"{body},\n{body}".encode()))], "path string, content binary")
    start = time.perf_counter()
    assert json_records(files).count() == 2
    assert time.perf_counter() - start < 30  # minutes, if each space were tried as the start of the end


@pytest.mark.parametrize("body", ['{"location":"a\tb"}', "{'location':'a'}", '{"speed_kmh":NaN}', '{"lane":1} x'])
def test_invalid_messages_are_quarantined(spark, body):
    row = (0, 1, None, body)
    messages = spark.createDataFrame([row], "partition_id int, offset long, enqueued_time timestamp, body string")
    assert decode_messages(messages).count() == 0 and quarantine_messages(messages).count() == 1


def test_numbers(spark):
    texts = ["85", " 8.5e1 ", "85d", "0x1p3", "1f", "nano", "fast", "-.5", "80.0"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(to_double(df.t).alias("d"), to_int(df.t).alias("i")).collect()
    assert [r.d for r in rows] == [85.0, 85.0, None, None, None, None, None, -0.5, 80.0]
    assert [r.i for r in rows] == [85, 85, None, None, None, None, None, None, 80]


def test_snapshot_opens_only_the_chosen_files(spark, tmp_path, monkeypatch):
    from roadlens.schemas import RECORD_SCHEMA
    from roadlens.sources import containers

    folder = tmp_path / "viola[tions]"
    folder.mkdir()
    for i in range(6):
        (folder / f"{i} é.json").write_text('{"location":"%d"}' % i)
    opened = []
    monkeypatch.setattr(containers, "list_container", lambda s, path, *a: opened.append(path) or list_container(s, path, *a))
    parent = str(tmp_path / "viola*")
    rows, errors = load_snapshot(spark, parent, RECORD_SCHEMA, max_files=2)
    assert rows.count() == 2 and errors.count() == 0
    assert opened[0] == parent and len(opened[1]) == 2


def test_daily_report(spark, data_dir):
    from collections import defaultdict

    from roadlens.plans import passage_jobs

    windows = defaultdict(lambda: [0, 0])
    for row in passage_jobs.traffic_summary_from_passages(spark, data_dir).selectExpr(
        "location", "to_date(from_utc_timestamp(window_start, 'Africa/Cairo')) AS day", "total_vehicles", "total_violation_count"
    ).collect():
        total = windows[row.location, row.day]
        total[0] += row.total_vehicles
        total[1] += row.total_violation_count
    plates, speeds = defaultdict(set), defaultdict(list)
    for row in passage_jobs.clean_passages(spark, data_dir).where("timestamp IS NOT NULL").selectExpr(
        "location", "plate_number", "speed_kmh", "to_date(from_utc_timestamp(timestamp - INTERVAL 1 MICROSECOND, 'Africa/Cairo')) AS day"
    ).collect():
        plates[row.location, row.day] |= {row.plate_number} - {None}
        speeds[row.location, row.day].append(row.speed_kmh)
    found = {(r.location, r.local_date): r for r in passage_jobs.location_daily_report(spark, data_dir).collect()}
    assert {k: [r.total_vehicles, r.total_violation_count] for k, r in found.items()} == dict(windows)
    assert {k: r.distinct_plate_count for k, r in found.items()} == {k: len(v) for k, v in plates.items()}
    assert all(abs(r.avg_speed - sum(speeds[k]) / len(speeds[k])) < 1e-9 for k, r in found.items())
