"""Readers for the stored tables, in batch and as streams.

Tables are Parquet. A table name resolves to `<data_dir>/<name>.parquet`, which may
be one file or a folder of part files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roadlens.schemas import CONTAINER_FILE_SCHEMA, HUB_MESSAGE_SCHEMA, PASSAGE_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "passages", PASSAGE_SCHEMA)


def read_hub_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hub_messages", HUB_MESSAGE_SCHEMA)


def read_container_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "container_files", CONTAINER_FILE_SCHEMA)


def stream_source_path(path: str) -> str:
    """A path Spark's file stream source accepts.

    The file source watches a folder or a glob, not a single file. A glob that matches
    only this path (its last character in brackets) serves for both, in any file system.
    """
    path = path.rstrip("/")
    return path if set(path) & set("*?[]{}") else f"{path[:-1]}[{path[-1]}]"


def read_table_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream a Parquet table (folder, glob or single file) with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(path))


#: The number of partitions that `spread` deals rows to; unset: rows stay where the scan puts them.
SPREAD_SETTING = "spark.roadlens.spreadPartitions"


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Deal rows round-robin to `partitions` before work that is heavy for each row, such as JSON parsing.

    Without the argument the Spark setting `spark.roadlens.spreadPartitions` decides, and
    without that nothing is moved. Set it for tables stored as a few large Parquet row
    groups, which scan as few tasks; tables with enough splits don't gain from it.
    """
    partitions = partitions or int(df.sparkSession.conf.get(SPREAD_SETTING, "0"))
    return df.repartition(partitions) if partitions else df
