"""Jobs over the plate cameras along routes: (spark, data_dir) -> DataFrame over `<data_dir>/route_reads.parquet`."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from roadlens.operators import routes
from roadlens.operators.convoys import convoy_candidates, whole_convoys
from roadlens.session import run_dir
from roadlens.sources.tables import read_table


def _reads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "route_reads")


def misread_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rarely read plates that are one character away from a plate read ten times as often."""
    return routes.misread_plates(_reads(spark, data_dir))


def travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long vehicles take from one intersection to the next, by hour of the day."""
    return routes.travel_times(_reads(spark, data_dir))


def traffic_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates in the four weeks from 6 April 2026 on which an intersection's traffic changed for good."""
    return routes.traffic_breaks(_reads(spark, data_dir), dt.date(2026, 4, 6))


def convoys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vehicles that were seen together on at least four days."""
    candidates, folder = convoy_candidates(_reads(spark, data_dir)), run_dir(spark, "convoys")
    candidates.write.parquet(folder)
    return whole_convoys(spark.read.schema(candidates.schema).parquet(folder))
