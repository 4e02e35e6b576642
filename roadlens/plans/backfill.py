"""Batch reprocessing of stored passages into the violation-record and summary tables.

The backfill judges and cleans the passages and writes both tables from the same
cleaned plan. Each write re-reads the columnar passage scan (pruned to the columns
it needs) rather than caching or checkpointing every cleaned row: judging is a
cheap projection, while materialising the cleaned rows would serialise the whole
table once more. The lineage is a scan and a projection, so a lost executor only
recomputes its own scan splits.

Both tables are partitioned by event date. A full backfill replaces each table as
a whole, so a rerun leaves it unchanged and never adds rows. A backfill of some
dates only (`replace="dates"`) uses dynamic partition overwrite: it replaces the
dates its input covers and keeps every other date.
"""

from __future__ import annotations

import hashlib
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions.time import utc_date
from roadlens.operators.cleaning import clean_records, violation_records
from roadlens.operators.rules import enrich
from roadlens.operators.summary import traffic_summary
from roadlens.schemas import RECORD_COLUMNS, RECORD_SCHEMA, SUMMARY_COLUMNS, SUMMARY_SCHEMA
from roadlens.session import shared_dir
from roadlens.sources.tables import read_passages, spread


def write_date_partitioned(df: DataFrame, path: str, date_of: str, dates: Collection[date] | None = None) -> None:
    """Write `df` partitioned by the UTC date of `date_of`.

    Without `dates` the whole table is replaced. With them, only rows of those dates are
    written, and only those dates are replaced; a date without rows keeps what it had.
    Rows are gathered by date first, in parts of a good file size, so the number of files
    follows the data and not the number of tasks.
    """
    dated = df.withColumn("event_date", utc_date(F.col(date_of)))
    if dates is not None:
        dated = dated.where(F.col("event_date").isin(*dates))
    (
        dated.hint("rebalance", F.col("event_date"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static" if dates is None else "dynamic")
        .partitionBy("event_date")
        .parquet(path)
    )


def run_backfill(
    passages: DataFrame, records_path: str, summaries_path: str, dates: Collection[date] | None = None
) -> None:
    """Judge, clean and write violation records and five-minute summaries.

    Pass all passages in either case. With `dates`, only those dates of both tables are
    redone: violation records by their event time, summaries by the end of their window.
    The window that ends at midnight needs passages of the day before.
    """
    cleaned = clean_records(enrich(passages))
    write_date_partitioned(violation_records(cleaned), records_path, "timestamp", dates)
    write_date_partitioned(traffic_summary(cleaned), summaries_path, "window_end", dates)


def backfill_paths(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """The two tables of the backfill of the passages in `data_dir`.

    Each input gets its own tables (named by a digest of its location) under the
    shared folder, so rerunning over the same input replaces them, and backfills of
    different inputs never overwrite each other.
    """
    digest = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    root = f"{shared_dir(spark)}/enforcement_backfill/{digest}"
    return f"{root}/violations", f"{root}/summaries"


def enforcement_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess all passages into the two tables; returns the violation-record table."""
    records_path, summaries_path = backfill_paths(spark, data_dir)
    run_backfill(spread(read_passages(spark, data_dir)), records_path, summaries_path)
    return spark.read.schema(RECORD_SCHEMA).parquet(records_path).select(*RECORD_COLUMNS)


def backfill_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary table written by the last backfill of the passages in `data_dir`."""
    return spark.read.schema(SUMMARY_SCHEMA).parquet(backfill_paths(spark, data_dir)[1]).select(*SUMMARY_COLUMNS)
