"""Distinct plates of longer times and larger areas, from small values stored once a day.

A distinct count can't be added up: a plate seen on two days would count twice. So each location and day stores a
HyperLogLog sketch, a value of a fixed size however many plates there are. Sketches of any days and locations merge
into that of all their plates. A report reads sketches only, and a new day adds its own without reading earlier
passages again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions.time import local_date
from roadlens.plans.passage_jobs import clean_passages
from roadlens.session import run_dir

#: 2**14 registers of a byte: 16 KB a sketch, and a standard error of 0.8 %.
REGISTERS = 14
DAILY_PLATES = "location string, plates binary, local_date date"


def store_daily_plates(cleaned: DataFrame, folder: str, time_zone: str = "Africa/Cairo") -> None:
    """Write one sketch per location and local day, replacing the days that `cleaned` has.

    Days are those of the daily report: a passage exactly at midnight belongs to the day that ends.
    """
    day = local_date(F.col("timestamp") - F.expr("INTERVAL 1 MICROSECOND"), time_zone)
    # Hashes also count an empty plate, which the sketch would skip as text.
    sketch = F.hll_sketch_agg(F.when(F.col("plate_number").isNotNull(), F.xxhash64("plate_number")), REGISTERS)
    daily = cleaned.where("timestamp IS NOT NULL").groupBy("location", day.alias("local_date")).agg(sketch.alias("plates"))
    (
        daily.select("location", "plates", "local_date")
        .hint("rebalance", F.col("local_date"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("local_date")
        .parquet(folder)
    )


def weekly_reach(daily: DataFrame) -> DataFrame:
    """Per location and week (from Monday): its days with a passage, its distinct plates, and those of all locations."""
    week = F.date_trunc("week", "local_date").cast("date")
    located = daily.groupBy("location", week.alias("week_start")).agg(F.count(F.lit(1)).alias("days"), F.hll_union_agg("plates").alias("seen"))
    city = located.groupBy("week_start").agg(F.hll_sketch_estimate(F.hll_union_agg("seen")).alias("city_plates"))
    return located.join(city, "week_start").select("location", "week_start", "days", F.hll_sketch_estimate("seen").alias("plates"), "city_plates")


def plate_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the daily plates of all cleaned passages in a new table, and report weekly reach from that table alone."""
    folder = run_dir(spark, "plate_reach") + "/daily_plates"
    store_daily_plates(clean_passages(spark, data_dir), folder)
    return weekly_reach(spark.read.schema(DAILY_PLATES).parquet(folder))
