"""Forecast of hourly traffic per intersection."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HOUR, _DAY, _WEEK = 3600, 24, 168


def hourly_forecast(cleaned: DataFrame, learn_from: datetime, start: datetime, hours: int = _WEEK) -> DataFrame:
    """Predict vehicles per location and hour from `start` on, and count those that came.

    Returns location, hour_start, predicted_vehicles and actual_vehicles for every location with a
    passage from learn_from until start, and every hour. Both times are whole UTC hours with a zone, whole weeks apart. The
    prediction is the mean of two averages over the learning period: of the same hour of the
    week, which follows the weekly rhythm, and of the same hour of the day, which rests on seven
    times as many hours. Passages from `start` on never change it.
    """
    weeks = (start - learn_from) // timedelta(weeks=1)
    if weeks < 1 or learn_from + timedelta(weeks=weeks) != start:
        raise ValueError("the learning period must be one or more whole weeks")
    first = int(start.timestamp()) // _HOUR
    time = F.col("timestamp")
    counts = (
        cleaned.where((time >= F.lit(learn_from)) & (time < F.lit(start + timedelta(hours=hours))))
        .groupBy("location", (F.floor(F.unix_seconds(time) / _HOUR) - first).alias("hour"))
        .agg(F.count(F.lit(1)).alias("vehicles"))
    )
    learned = counts.where("hour < 0")
    of_week = learned.groupBy("location", F.pmod("hour", F.lit(_WEEK)).alias("week_hour")).agg((F.sum("vehicles") / weeks).alias("weekly"))
    of_day = learned.groupBy("location", F.pmod("hour", F.lit(_DAY)).alias("day_hour")).agg((F.sum("vehicles") / (7 * weeks)).alias("daily"))
    wanted = (
        learned.select("location")
        .distinct()
        .withColumn("hour", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(hours - 1).cast("long"))))
        .withColumns({"week_hour": F.col("hour") % _WEEK, "day_hour": F.col("hour") % _DAY})
    )
    none = F.lit(0.0)
    return (
        wanted.join(of_week, ["location", "week_hour"], "left")
        .join(of_day, ["location", "day_hour"], "left")
        .join(counts.where("hour >= 0"), ["location", "hour"], "left")
        .select(
            "location",
            F.timestamp_seconds((F.col("hour") + first) * _HOUR).alias("hour_start"),
            ((F.coalesce("weekly", none) + F.coalesce("daily", none)) / 2).alias("predicted_vehicles"),
            F.coalesce("vehicles", F.lit(0)).cast("long").alias("actual_vehicles"),
        )
    )
