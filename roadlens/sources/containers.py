"""Stored JSON files of the storage containers: choose, split into records, type, report.

The enforcement stream writes violation records to the `violations` container and
five-minute summaries to `output`. Writers differ in framing: JSON Lines, compact or
pretty arrays, arrays still open while being written, single objects, text with a
byte-order mark and CRLF line ends. Files can be empty, blank, broken or not UTF-8.

Design: one row per file (path, container, modified_at, size, content). The file
choice runs on metadata only, so its scan prunes the content column. It has a dozen
rows by default, whose paths then select the content: files of a folder are opened by
path, and a stored table is scanned with a filter on the path. Splitting a file into records is a projection plus an
`explode`, all built-in expressions. A file is one row, so one file is handled by
one task; for very large JSON Lines files use `read_json_lines`, which splits files.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadlens.config import SNAPSHOT_FILES
from roadlens.functions.json_text import (
    is_json_object,
    json_pieces,
    strip_bom,
    strip_line,
    utf8_text,
)
from roadlens.functions.lenient import raw_schema, typed_fields
from roadlens.functions.planning import compute_once
from roadlens.schemas import RECORD_SCHEMA, SUMMARY_SCHEMA


def list_container(spark: SparkSession, path: str | list[str], container: str | None = None) -> DataFrame:
    """Files under a container folder, as rows of (path, container, modified_at, size, content).

    Uses Spark's binaryFile source: listing is distributed for large folders, and
    `content` is read for every listed file if a step uses it, so choose files first
    and list those alone (see `chosen_files`).
    Zero-byte files are not listed, which matches the rule that empty files never count.
    A file removed between listing and reading (retention, compaction) is skipped
    rather than failing the load.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("ignoreMissingFiles", "true")
        .load(path)
    )
    if container is None:
        first = path if isinstance(path, str) else path[0]
        container = first.rstrip("/").rsplit("/", 1)[-1]
    return files.select(
        F.col("path"),
        F.lit(container).alias("container"),
        F.col("modificationTime").alias("modified_at"),
        F.col("length").alias("size"),
        F.col("content"),
    )


def recent_files(files: DataFrame, limits: Mapping[str, int] = SNAPSHOT_FILES) -> DataFrame:
    """Per container, the newest non-empty files: by modified_at descending, then path.

    Returns (container, path, modified_at, size, rank), rank 1 being the newest.
    Blank and undecodable files count; empty files never do. Spark turns the ranking
    into a per-partition top-k before the shuffle (a window group limit), so only a
    few rows per container cross the network however many files there are.
    """
    largest = max(limits.values())
    order = Window.partitionBy("container").orderBy(F.desc("modified_at"), F.asc("path"))
    limit = F.lit(None).cast("int")
    for name, n in limits.items():
        limit = F.when(F.col("container") == name, F.lit(n)).otherwise(limit)
    return (
        files.where((F.col("size") > 0) & F.col("container").isin(*limits.keys()))
        .select("container", "path", "modified_at", "size")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= largest)
        .where(F.col("rank") <= limit)
    )


def chosen_files(
    files: DataFrame,
    limits: Mapping[str, int] = SNAPSHOT_FILES,
    open_paths: Callable[[list[str]], DataFrame] | None = None,
) -> DataFrame:
    """The recent files with their content and rank.

    The choice is made now, on metadata; it has at most sum(limits) rows. `open_paths`
    reads the chosen files alone; without it, `files` is filtered by path, which reaches a
    Parquet scan.
    """
    ranks = {row["path"]: row["rank"] for row in recent_files(files, limits).select("path", "rank").collect()}
    if not ranks:
        return files.where(F.lit(False)).withColumn("rank", F.lit(None).cast("int"))
    found = open_paths(list(ranks)) if open_paths else files
    rank = F.create_map(*(F.lit(x) for pair in ranks.items() for x in pair))
    return found.where(F.col("path").isin(*ranks)).withColumn("rank", rank[F.col("path")])


def stored_text(content: Column) -> Column:
    """A file's text after one leading byte-order mark; null when it is not valid UTF-8."""
    return strip_bom(utf8_text(content))


def json_records(files: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per JSON object record of each file: (path, *keep, ordinal, record).

    Text is UTF-8 after one leading byte-order mark is dropped; a file that is not
    valid UTF-8, or blank, gives no rows. When the whole text is one JSON document
    its records are the array's elements or the object itself. Otherwise each line is
    trimmed, loses trailing commas, and is kept when it is one JSON value on its own,
    so an array left open still yields its records. Values that are not objects are
    dropped. `ordinal` numbers the kept records of a file from 1, in file order.
    """
    keep = keep or []
    objects = F.transform(F.filter(json_pieces(stored_text(F.col("content"))), lambda p: p["is_object"]), lambda p: p["text"])
    return files.select("path", *keep, F.posexplode(objects).alias("_pos", "record")).select(
        "path", *keep, (F.col("_pos") + 1).cast("int").alias("ordinal"), "record"
    )


def decode_records(records: DataFrame, schema: StructType, keep: list[str] | None = None) -> DataFrame:
    """Typed fields of each record by exact key, with the tolerant conversions of
    `roadlens.functions.lenient`; unknown keys are ignored, repeated records kept."""
    keep = keep if keep is not None else ["path", "ordinal"]
    raw = F.from_json(F.col("record"), raw_schema(schema))
    parsed = compute_once(records, keep, {"_raw": raw})
    return parsed.select(*keep, *typed_fields(F.col("_raw"), schema))


def load_violation_snapshot(files: DataFrame, max_files: int = SNAPSHOT_FILES["violations"]) -> DataFrame:
    """Typed violation records of the newest violation files, with path, ordinal and file rank."""
    chosen = chosen_files(files.where(F.col("container") == "violations"), {"violations": max_files})
    return decode_records(json_records(chosen, keep=["rank"]), RECORD_SCHEMA, keep=["path", "ordinal", "rank"])


def load_summary_snapshot(files: DataFrame, max_files: int = SNAPSHOT_FILES["output"]) -> DataFrame:
    """Typed summary rows of the newest summary files, with path, ordinal and file rank.

    Summaries of one window found in two files are both kept.
    """
    chosen = chosen_files(files.where(F.col("container") == "output"), {"output": max_files})
    return decode_records(json_records(chosen, keep=["rank"]), SUMMARY_SCHEMA, keep=["path", "ordinal", "rank"])


def load_container(files: DataFrame, container: str = "violations", schema: StructType = RECORD_SCHEMA) -> DataFrame:
    """Typed records of every non-empty file of a container, for history-wide reporting.

    `schema` may hold just the fields that are needed; others are then not decoded.
    """
    selected = files.where((F.col("container") == container) & (F.col("size") > 0))
    return decode_records(json_records(selected), schema)


def summary_history(files: DataFrame) -> DataFrame:
    """Every stored five-minute summary once: one row per location and window_end.

    A window that is stored several times has the whole record of the newest file (ties: by path, then
    the lowest ordinal). `versions` counts its records, and `path` names the file the row came from.
    Records without a location or a window_end are left out.
    """
    selected = files.where((F.col("container") == "output") & (F.col("size") > 0))
    stored = decode_records(json_records(selected, keep=["modified_at"]), SUMMARY_SCHEMA, keep=["path", "ordinal", "modified_at"])
    newest = F.struct(-F.unix_micros("modified_at"), "path", "ordinal")
    kept = [f.name for f in SUMMARY_SCHEMA if f.name not in ("location", "window_end")]
    windows = (
        stored.where("location IS NOT NULL AND window_end IS NOT NULL")
        .groupBy("location", "window_end")
        .agg(F.min_by(F.struct(*kept, "path"), newest).alias("record"), F.count(F.lit(1)).alias("versions"))
    )
    return windows.select("location", "window_end", "record.*", "versions").select(*SUMMARY_SCHEMA.names, "versions", "path")


def load_errors(files: DataFrame) -> DataFrame:
    """Non-empty files whose bytes are not valid UTF-8: loading skips them and goes on."""
    return files.where((F.col("size") > 0) & utf8_text(F.col("content")).isNull()).select("path", "container")


def read_json_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Records of large JSON Lines files, read with a splittable line reader.

    Returns (path, record). Lines end at LF or CRLF. They are trimmed and lose trailing commas as in
    `json_records`; lines that are not one JSON object are skipped. Unlike
    `json_records` this reads one file with many tasks, so it suits JSON Lines only. The reader itself
    drops a byte-order mark at the start of a file; anywhere else it makes a line invalid.
    """
    lines = spark.read.text(paths, lineSep="\n").select(F.input_file_name().alias("path"), F.col("value"))
    records = compute_once(lines, ["path"], {"record": strip_line(F.col("value"))})
    return records.where(is_json_object(F.col("record")))


def load_snapshot(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files: int | None = 10,
    container: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Typed records of the newest non-empty files under a container folder, and load errors.

    Returns (rows, errors). Rows carry path, ordinal, file rank and the `schema`
    fields. Errors are (path, container, error) rows: files that are not UTF-8, or
    the folder itself when it cannot be listed, in which case rows is empty. With
    `max_files=None` every non-empty file is read (a stream's sink can write many
    small files per micro-batch, so the newest ten may span little time).
    """
    name = container if container is not None else path.rstrip("/").rsplit("/", 1)[-1]
    error_schema = "path string, container string, error string"
    try:
        files = list_container(spark, path, name)  # the reader lists the folder now
    except Exception as failure:
        reason = (str(failure).splitlines() or [type(failure).__name__])[0]
        errors = spark.createDataFrame([(path, name, reason)], error_schema)
        empty = spark.createDataFrame([], "path string, ordinal int, rank int").select(
            "path", "ordinal", "rank", *[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
        )
        return empty, errors
    if max_files is None:
        chosen = files.where(F.col("size") > 0).withColumn("rank", F.lit(None).cast("int"))
    else:
        chosen = chosen_files(
            files,
            {name: max_files},
            lambda paths: list_container(spark, [re.sub(r"([\\*?\[\]{}])", r"\\\1", p) for p in paths], name),
        )
    rows = decode_records(json_records(chosen, keep=["rank"]), schema, keep=["path", "ordinal", "rank"])
    errors = load_errors(chosen).withColumn("error", F.lit("not valid UTF-8"))
    return rows, errors
