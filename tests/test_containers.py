"""Stored container files: file choice, record splitting, typed loads, errors,
snapshot profile and preview, against plain-Python parsing and hand-made files."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from roadlens.schemas import CONTAINER_FILE_SCHEMA
from roadlens.sources.containers import json_records, list_container, load_errors, recent_files


def _records_as_values(rows):
    return [{"path": r["path"], "ordinal": r["ordinal"], "record": json.loads(r["record"])
             if isinstance(r["record"], str) else r["record"]} for r in rows]


def _canonical(rows):
    return sorted((r["path"], r["ordinal"], json.dumps(r["record"], sort_keys=True)) for r in rows)


# ---- hand-made files ---------------------------------------------------------------------------

# Made-up stored files, one per framing or fault, with the values of `a` each should give.
FRAMINGS = [
    ("json_lines", b'{"a":1}\n{"a":2}\n', [1, 2]),
    ("bom_crlf", '\ufeff{"a":1}\r\n{"a":2}\r\n'.encode(), [1, 2]),
    ("one_object", b'{\n "a":1\n}', [1]),
    ("compact_array", b'[{"a":1},{"a":2}]', [1, 2]),
    ("pretty_array", b'[\n {\n "a":1\n },\n {\n "a":2\n }\n]', [1, 2]),
    ("unclosed_array", b'[\n{"a":1},\n{"a":2},\n', [1, 2]),
    ("bracket_on_first", b'[{"a":1},\n{"a":2},\n{"a":3}', [2, 3]),
    ("unopened_array", b'{"a":1},\n{"a":2}\n]', [1, 2]),
    ("bracket_on_last", b'{"a":1},\n{"a":2}]', [1]),
    ("broken_line", b'{"a":1}\n{oops\n{"a":2}', [1, 2]),
    ("trailing_junk", b'{"a":1} junk\n{"a":2}', [2]),
    ("whitespace", b" \n", []),
    ("empty", b"", []),
    ("invalid_utf8", b'{"a":1}\n{"a":"\xff"}\n', []),
    ("scalars_dropped", b'[1, "{\\"a\\":9}", {"a":1}, null, [2], {"a":2}]', [1, 2]),
]


@pytest.fixture(scope="module")
def framed(spark):
    base = dt.datetime(2026, 4, 6, 12, 0, 0)
    rows = [
        (f"violations/{name}.json", "violations", base + dt.timedelta(minutes=i), len(content), bytearray(content))
        for i, (name, content, _) in enumerate(FRAMINGS)
    ]
    return spark.createDataFrame(rows, CONTAINER_FILE_SCHEMA)


def test_framings(framed):
    got = {}
    for r in json_records(framed).orderBy("path", "ordinal").collect():
        got.setdefault(r.path, []).append(json.loads(r.record)["a"])
    for name, _, values in FRAMINGS:
        assert got.get(f"violations/{name}.json", []) == values, name


def test_invalid_utf8_is_an_error_and_empty_files_are_not(framed):
    assert [r.path for r in load_errors(framed).collect()] == ["violations/invalid_utf8.json"]
    chosen = [r.path for r in recent_files(framed, {"violations": 10}).orderBy("rank").collect()]
    assert "violations/empty.json" not in chosen and "violations/whitespace.json" in chosen
    assert len(chosen) == 10 and chosen[0] == "violations/scalars_dropped.json"


def test_list_container_reads_a_folder(spark, tmp_path):
    folder = tmp_path / "violations" / "2026" / "04"
    folder.mkdir(parents=True)
    (folder / "a.json").write_bytes(b'{"a":1}\n{"a":2}\n')
    (folder / "b.json").write_bytes(b"")
    files = list_container(spark, str(tmp_path / "violations"))
    assert files.columns == ["path", "container", "modified_at", "size", "content"]
    # Spark's file reader lists no zero-byte files; empty files never count anyway.
    assert sorted(r.size for r in files.collect()) == [16]
    assert [json.loads(r.record)["a"] for r in json_records(files).orderBy("ordinal").collect()] == [1, 2]


def test_load_snapshot_from_a_folder_and_a_missing_folder(spark, tmp_path):
    import os

    from roadlens.schemas import SUMMARY_SCHEMA
    from roadlens.sources.containers import load_snapshot

    folder = tmp_path / "output"
    folder.mkdir()
    # Made-up summary files: the older holds two windows, the newer one window and a bad speed.
    (folder / "old.json").write_text('[{"location": "Site 0", "window_end": "2026-04-06T10:05:00.0000000Z", '
                                     '"total_vehicles": 3, "avg_speed": 40.5},\n{"location": "Site 1"}]')
    (folder / "new.json").write_text('{"location": "Site 0", "window_end": "2026-04-06T10:10:00Z", "avg_speed": "fast"}\n')
    (folder / "bad.json").write_bytes(b'{"location": "\xff"}\n')
    for i, name in enumerate(["old.json", "new.json", "bad.json"]):
        os.utime(folder / name, (1_700_000_000 + i, 1_700_000_000 + i))
    rows, errors = load_snapshot(spark, str(folder), SUMMARY_SCHEMA, max_files=2)
    got = sorted((r.rank, r.ordinal, r.location, r.avg_speed) for r in rows.collect())
    assert got == [(2, 1, "Site 0", None)]
    assert [r.path.rsplit("/", 1)[-1] for r in errors.collect()] == ["bad.json"]
    rows, errors = load_snapshot(spark, str(folder), SUMMARY_SCHEMA, max_files=None)
    assert rows.count() == 3
    rows, errors = load_snapshot(spark, str(tmp_path / "missing"), SUMMARY_SCHEMA)
    assert rows.count() == 0 and rows.columns[3:] == SUMMARY_SCHEMA.fieldNames()
    assert errors.count() == 1


def test_coerce_types_fills_absent_columns(spark):
    from roadlens.functions.lenient import coerce_types
    from roadlens.schemas import SUMMARY_SCHEMA

    df = spark.createDataFrame([("Site 0", "2026-04-06T10:05:00Z", "72.35")], "location string, window_end string, avg_speed string")
    row = coerce_types(df, SUMMARY_SCHEMA).first()
    assert row.location == "Site 0" and row.avg_speed == 72.35 and row.total_vehicles is None
    assert row.window_end == dt.datetime(2026, 4, 6, 10, 5)


def test_json_lines_reader_splits_lines(spark, tmp_path):
    from roadlens.sources.containers import read_json_lines

    # Made-up JSON Lines file with a BOM, CRLF ends, a blank line, junk and a trailing comma.
    (tmp_path / "big.json").write_bytes('\ufeff{"a":1}\r\n\r\n{oops\r\n{"a":2},\r\n{"a":3} junk\r\n'.encode())
    got = sorted(json.loads(r.record)["a"] for r in read_json_lines(spark, str(tmp_path / "big.json")).collect())
    assert got == [1, 2]


def test_event_stream_from_a_landing_folder(spark, tmp_path):
    from roadlens.sources.messages import read_event_stream

    # Made-up hub messages dropped as JSON files into a landing folder.
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "m.json").write_text('{"partition_id": 1, "offset": 7, "enqueued_time": "2026-04-06T10:00:00Z", "body": "{}"}\n')
    stream = read_event_stream(spark, "json", {"path": str(tmp_path / "in")})
    assert stream.isStreaming and stream.columns == ["partition_id", "offset", "enqueued_time", "body"]
    query = stream.writeStream.format("memory").queryName("landing").trigger(availableNow=True).start()
    query.awaitTermination()
    assert [(r.partition_id, r.offset, r.body) for r in spark.table("landing").collect()] == [(1, 7, "{}")]
