"""Intermediate tables in the folder that the driver and all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlens.session import run_dir


class Scratch:
    """Writes tables under one shared folder and reads them back.

    A table read back has no lineage, so a lost executor costs no earlier work. Its size is known, so
    Spark can choose joins by it, and its rows carry no partitioning, so Spark can split skewed joins.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = run_dir(spark, "corpus")
        self._count = 0

    def save(self, df: DataFrame) -> DataFrame:
        self._count += 1
        path = f"{self.folder}/{self._count:03d}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
