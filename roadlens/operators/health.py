"""How reliable the cameras of each intersection are."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_MICROS = 1_000_000


def exact_percentile(values: DataFrame, key: str, value: str, percent: int, width: int) -> DataFrame:
    """Per key the smallest occurring value that at least `percent` % of its values don't exceed: (key, value).

    Values are whole numbers; nulls don't count. Keys are not null. Equal values are counted first. Sums over ranges of
    `width` then tell in which range the percentile lies, and only that range is put in order. So no
    task sorts all values of a frequent key.
    """
    counts = values.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("range", F.floor(F.col(value) / width))
    ranges = counts.groupBy(key, "range").agg(F.sum("n").alias("in_range"))
    of_key = Window.partitionBy(key)
    up_to = F.sum("in_range").over(of_key.orderBy("range"))
    place = F.ceil(F.sum("in_range").over(of_key) * percent / F.lit(100).cast("decimal(3,0)"))
    holding = (
        ranges.select(key, "range", (place - up_to + F.col("in_range")).alias("place"), "in_range")
        .where("place BETWEEN 1 AND in_range")
        .select(key, "range", "place")
    )
    seen = F.sum("n").over(Window.partitionBy(key, "range").orderBy(value))
    reached = counts.join(holding, [key, "range"]).withColumn("seen", seen).where("seen >= place")
    return reached.groupBy(key).agg(F.min(value).alias(value))


def camera_health(events: DataFrame, late_seconds: int = 60) -> DataFrame:
    """Per location: messages, unread plates, missing signals, impossible readings, late messages, and the 95th percentile of delays.

    events are decoded messages with their enqueued_time; those without a location are left
    out, and resent ones count each time. A delay is the time from the event until the hub
    accepted its message, negative if the camera's clock runs ahead.
    """
    delay = F.unix_micros("enqueued_time") - F.unix_micros("timestamp")
    rows = events.where("location IS NOT NULL").withColumn("delay", delay)
    speed, lane = F.col("speed_kmh"), F.col("lane")
    unread = F.coalesce(F.regexp_replace("plate_number", r"(?U)\s+", "") == "", F.lit(True))
    counts = rows.groupBy("location").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(unread).alias("unread_plates"),
        F.count_if(F.col("traffic_light").isNull()).alias("missing_signals"),
        F.count_if((speed < 0) | (speed >= 200) | F.isnan(speed) | ~lane.isin(1, 2, 3)).alias("impossible_readings"),
        F.count_if(F.col("delay") > late_seconds * _MICROS).alias("late_messages"),
    )
    slowest = exact_percentile(rows.select("location", "delay"), "location", "delay", 95, _MICROS)
    return counts.join(slowest, "location", "left").withColumn("p95_delay_seconds", F.col("delay") / _MICROS).drop("delay")
