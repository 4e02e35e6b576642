"""A warehouse of all stored files' records, filled run by run.

A warehouse folder holds four tables. `files` has a row per file and load: what became of the file, and how many records
and rejected pieces it gave. `violations` and `summaries` hold the typed records, and `rejects` the text of every piece
that is no record. Every load appends its own part to each table, and to `files` last. A file counts as loaded once it is
in `files`, and readers take only its newest version. So nothing is ever rewritten: a changed file's rows replace the
earlier ones, a load that failed leaves nothing to see, and neither the order of loads nor loading again matters.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadlens.functions.json_text import WHITE_SPACE, json_pieces
from roadlens.schemas import RECORD_SCHEMA, SUMMARY_SCHEMA
from roadlens.session import run_dir
from roadlens.sources.containers import decode_records, stored_text
from roadlens.sources.tables import read_container_files, spread

_KEY = StructType().add("path", "string").add("ordinal", "integer")
TABLES = {
    "files": StructType().add("path", "string").add("container", "string").add("modified_at", "timestamp").add("status", "string").add("records", "long").add("rejected", "long"),
    "violations": StructType([*_KEY.fields, *RECORD_SCHEMA.fields]),
    "summaries": StructType([*_KEY.fields, *SUMMARY_SCHEMA.fields]),
    "rejects": StructType(list(_KEY.fields)).add("text", "string"),
}
#: The table and the record fields of each container.
_CONTAINERS = {"violations": ("violations", RECORD_SCHEMA), "output": ("summaries", SUMMARY_SCHEMA)}


def _with_load(table: str) -> StructType:
    return StructType(list(TABLES[table].fields)).add("load", "string")


def _parts(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A table's rows of all loads."""
    return spark.read.schema(_with_load(table)).parquet(f"{folder}/{table}")


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """The newest version of every loaded file, with the load it came with."""
    newest = F.max_by(F.struct("*"), F.struct("modified_at", "load"))
    return _parts(spark, folder, "files").groupBy("path").agg(newest.alias("file")).select("file.*")


def read_warehouse(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The rows of `violations`, `summaries` or `rejects` that come from the newest version of their file."""
    current = read_files(spark, folder).select("path", "load")
    return _parts(spark, folder, table).join(current, ["path", "load"], "left_semi").select(*TABLES[table].names)


def load_files(files: DataFrame, folder: str) -> None:
    """Load those stored files that are new or were modified since they were loaded.

    Files of other containers than violations and output are left out. Records are numbered from 1 in a file, and so are
    its rejected pieces. Every file is parsed once.
    """
    spark, load = files.sparkSession, uuid.uuid4().hex
    for table in TABLES:  # an append of no rows creates a table, so that the first load can read it
        spark.createDataFrame([], _with_load(table)).write.mode("append").partitionBy("load").parquet(f"{folder}/{table}")
    known = read_files(spark, folder).select("path", F.col("modified_at").alias("known_at"))
    fresh = files.where(F.col("container").isin(*_CONTAINERS)).join(known, "path", "left").where("known_at IS NULL OR modified_at > known_at")
    text = stored_text(F.col("content"))
    status = (
        F.when(F.col("size") == 0, "empty").when(text.isNull(), "unreadable").when(F.btrim(text, F.lit(WHITE_SPACE)) == "", "empty").otherwise("loaded")
    )
    parsed = f"{run_dir(spark, 'warehouse')}/parsed"
    fresh.select("path", "container", "modified_at", status.alias("status"), F.when(status == "loaded", json_pieces(text)).alias("pieces")).write.parquet(parsed)
    found = spark.read.parquet(parsed)

    def numbered(is_object: bool) -> DataFrame:
        pieces = F.filter("pieces", lambda p: p["is_object"] == is_object)
        return found.select("path", "container", F.posexplode(pieces).alias("at", "piece")).select("path", "container", (F.col("at") + 1).alias("ordinal"), "piece.text")

    def append(rows: DataFrame, table: str) -> None:
        rows.write.mode("append").parquet(f"{folder}/{table}/load={load}")

    for container, (table, schema) in _CONTAINERS.items():
        append(decode_records(numbered(True).where(F.col("container") == container).withColumnRenamed("text", "record"), schema), table)
    append(numbered(False).drop("container"), "rejects")
    def count(is_object: bool) -> Column:
        return F.when(F.col("pieces").isNull(), 0).otherwise(F.size(F.filter("pieces", lambda p: p["is_object"] == is_object))).cast("bigint")

    append(found.select("path", "container", "modified_at", "status", count(True).alias("records"), count(False).alias("rejected")), "files")


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every stored file into a new warehouse, and report what became of each."""
    folder = run_dir(spark, "warehouse_load")
    load_files(spread(read_container_files(spark, data_dir)), folder)
    return read_files(spark, folder).drop("load")
