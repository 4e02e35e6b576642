"""The warehouse of stored files against plain Python, in one load and in several."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from conftest import as_rows
from roadlens.plans import container_jobs, warehouse
from roadlens.plans.warehouse import TABLES, load_files, read_files, read_warehouse
from roadlens.sources.tables import read_container_files

SPACE = "\t\n\x0b\x0c\r \x85\xa0"


def tables(spark, folder):
    return {name: as_rows(read_warehouse(spark, folder, name).collect(), schema.names) for name, schema in TABLES.items() if name != "files"}


def test_loads_in_any_order_leave_the_same_tables(spark, data_dir, tmp_path):
    files = read_container_files(spark, data_dir)
    one, many = str(tmp_path / "one"), str(tmp_path / "many")
    load_files(files, one)
    half = F.crc32("path") % 2 == 0
    older = files.where(half).withColumns({"modified_at": F.col("modified_at") - F.expr("INTERVAL 1 DAY"), "content": F.lit(b'{"location":"old"}\nold'), "size": F.lit(22).cast("long")})
    for part in (older, files.where(~half), files, older, files):
        load_files(part, many)
    assert as_rows(read_files(spark, one).collect(), ["path", "modified_at", "records"]) == as_rows(read_files(spark, many).collect(), ["path", "modified_at", "records"])
    found = tables(spark, one)
    assert found == tables(spark, many)
    assert found["violations"] == as_rows(container_jobs.full_container_load(spark, data_dir).collect(), TABLES["violations"].names)
    assert len(found["rejects"]) == sum(r.rejected for r in read_files(spark, one).collect())


def test_rejected_text_is_kept(spark, tmp_path):
    texts = ['[1,{"location":"a"},"{}",null]', '{"location":"b"} x\n[\n{"location":"c"},\n\n]', "7", " \n", '{"location":"d"}']
    stamp = dt.datetime(2026, 4, 10, tzinfo=dt.timezone.utc)
    rows = [(str(i), "violations", stamp, len(t), bytearray(t.encode())) for i, t in enumerate(texts)]
    load_files(spark.createDataFrame(rows, "path string, container string, modified_at timestamp, size long, content binary"), str(tmp_path))
    rejects = sorted(tuple(r) for r in read_warehouse(spark, str(tmp_path), "rejects").collect())
    assert rejects == [("0", 1, "1"), ("0", 2, "{}"), ("0", 3, "null"), ("1", 1, '{"location":"b"} x'), ("2", 1, "7")]
    assert sorted((r.path, r.ordinal, r.location) for r in read_warehouse(spark, str(tmp_path), "violations").collect()) == [("0", 1, "a"), ("1", 1, "c"), ("4", 1, "d")]
