"""Questions to the plate cameras along routes: misread plates, travel times, and lasting changes of traffic.

Readings have read_id, plate_number, timestamp and location. A resent reading keeps its read_id.
"""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.time import local_hour, utc_date
from roadlens.operators.incidents import plain_plate

_MICROS = 1_000_000


def misread_plates(reads: DataFrame, times: int = 10) -> DataFrame:
    """Pairs of plates where one wrong, added or missing character makes `plate` of `likely_plate`.

    Returns plate, likely_plate, readings, likely_readings. The likely plate has at least `times` as many readings.
    Plates compare as in `plain_plate`; unread ones are left out.

    Plates meet through an index of deletions. Two plates that differ in one character are equal without it, and a
    plate with a character too many is the other one without it. So each plate is joined by hashes of itself and of what
    is left without each of its characters, and no plate is compared with all others.
    """
    plate = plain_plate(F.col("plate_number"))
    counts = reads.select(plate.alias("plate"), "read_id").where("plate != ''").groupBy("plate").agg(F.count_distinct("read_id").alias("readings"))

    def without(i: Column) -> tuple[Column, Column]:
        return F.substring("plate", F.lit(1), i - 1), F.substring("plate", i + 1, F.length("plate"))

    places = F.sequence(F.lit(1), F.length("plate"))
    replaced = F.transform(places, lambda i: F.xxhash64(i, *without(i)))
    shorter, whole = F.transform(places, lambda i: F.concat(*without(i))), F.array("plate")

    def hashed(side: str, texts: Column) -> Column:
        return F.transform(texts, lambda text: F.xxhash64(F.lit(side), text))

    def keys(added: Column, missing: Column) -> Column:
        return F.explode(F.array_distinct(F.concat(replaced, hashed("added", added), hashed("missing", missing))))

    rare = counts.select("plate", "readings", keys(shorter, whole).alias("key"))
    common = counts.where(F.col("readings") >= times).select(
        F.col("plate").alias("likely_plate"), F.col("readings").alias("likely_readings"), keys(whole, shorter).alias("key")
    )
    pairs = rare.join(common, "key").where(F.col("likely_readings") >= times * F.col("readings"))
    # Equal hashes alone prove nothing.
    return pairs.where(F.levenshtein("plate", "likely_plate", 1) == 1).select("plate", "likely_plate", "readings", "likely_readings")


def trips(reads: DataFrame, minutes: int = 60) -> DataFrame:
    """Each reading and the plate's next one, if that is elsewhere and at most `minutes` later.

    Returns plate, from_location, to_location, started_at, seconds. Readings without a plate, time or location are left
    out; those equal in all three count once, and those at the same time are in the order of their locations.

    Time is cut into slots of `minutes`. A trip ends in its own slot or the next, so a slot only needs the first
    reading of the next one besides its own, and a plate that is read very often is spread over its slots.
    """
    slot = F.floor(F.unix_micros("timestamp") / (60 * minutes * _MICROS))
    own = (
        reads.select(plain_plate(F.col("plate_number")).alias("plate"), "timestamp", "location")
        .where("plate != '' AND timestamp IS NOT NULL AND location IS NOT NULL")
        .distinct()
        .select("plate", slot.alias("slot"), F.struct("timestamp", "location").alias("read"), F.lit(True).alias("starts"))
    )
    following = own.groupBy("plate", "slot").agg(F.min("read").alias("read")).select("plate", F.col("slot") - 1, "read", F.lit(False))
    after = F.lead("read").over(Window.partitionBy("plate", "slot").orderBy("read"))
    micros = F.unix_micros("next.timestamp") - F.unix_micros("read.timestamp")
    return (
        own.union(following)
        .withColumn("next", after)
        .where(F.col("starts") & (F.col("next.location") != F.col("read.location")) & (micros <= 60 * minutes * _MICROS))
        .select("plate", F.col("read.location").alias("from_location"), F.col("next.location").alias("to_location"), F.col("read.timestamp").alias("started_at"), (micros / _MICROS).alias("seconds"))
    )


def travel_times(reads: DataFrame, time_zone: str = "Africa/Cairo", accuracy: int = 1000) -> DataFrame:
    """Per from_location, to_location and local hour of the start: trips, median_seconds and p90_seconds.

    Quantiles come from mergeable summaries of a fixed size, so a busy route is summed up in parts. Their rank is off by
    at most one in `accuracy`.
    """
    quantiles = F.percentile_approx("seconds", [0.5, 0.9], accuracy)
    hour = local_hour(F.col("started_at"), time_zone).cast("int")
    grouped = trips(reads).groupBy("from_location", "to_location", hour.alias("hour")).agg(F.count(F.lit(1)).alias("trips"), quantiles.alias("q"))
    return grouped.select("from_location", "to_location", "hour", "trips", F.get("q", 0).alias("median_seconds"), F.get("q", 1).alias("p90_seconds"))


def best_breaks(counts: list[int], least: int, price: Fraction) -> list[int]:
    """Where to divide a series into stretches of at least `least`, at the least cost.

    The cost is the sum of squared differences from each stretch's mean, and for each break `price` times what that sum
    is without any. Of equal costs the fewer breaks win, then the earlier ones. All sums are exact.
    """
    sums, squares = [0], [0]
    for n in counts:
        sums.append(sums[-1] + n)
        squares.append(squares[-1] + n * n)

    def spread(start: int, end: int) -> Fraction:
        return squares[end] - squares[start] - Fraction((sums[end] - sums[start]) ** 2, end - start)

    fee = price * spread(0, len(counts))
    best = {0: (Fraction(0), 0, ())}  # by where the last stretch ends: cost, number of breaks, breaks
    for end in range(least, len(counts) + 1):
        best[end] = min(
            (cost + spread(start, end) + (fee if start else 0), n + (start > 0), breaks + ((start,) if start else ()))
            for start, (cost, n, breaks) in best.items()
            if start <= end - least
        )
    return list(best[len(counts)][2])


def traffic_breaks(reads: DataFrame, first: dt.date, days: int = 28, least: int = 7, price: float = 0.2) -> DataFrame:
    """The dates on which a location's daily number of readings changed for good.

    Returns location, break_date, mean_before and mean_after, for the `days` UTC dates from `first` on; dates without a
    reading count 0. See `best_breaks` for `least` and `price`. Only a location's daily numbers meet in one row.
    """
    if days < least:
        raise ValueError("there are fewer days than a stretch needs")
    date, fee = utc_date(F.col("timestamp")), Fraction(str(price))
    day = F.date_diff(date, F.lit(first))
    daily = (
        reads.where(F.col("location").isNotNull() & day.between(0, days - 1))
        .groupBy("location", day.alias("day"))
        .agg(F.count_distinct("read_id").alias("n"))
    )
    by_day = F.map_from_entries(F.collect_list(F.struct("day", "n")))
    series = F.transform(F.sequence(F.lit(0), F.lit(days - 1)), lambda d: F.coalesce(F.try_element_at("numbers", d), F.lit(0)))

    def divide(numbers: pa.Array) -> pa.Array:
        found = []
        for counts in numbers.to_pylist():
            edges = [0, *best_breaks(counts, least, fee), days]
            means = [sum(counts[a:b]) / (b - a) for a, b in zip(edges, edges[1:])]
            found.append([{"day": at, "before": a, "after": b} for at, a, b in zip(edges[1:-1], means, means[1:])])
        return pa.array(found, pa.list_(pa.struct({"day": pa.int32(), "before": pa.float64(), "after": pa.float64()})))

    breaks = F.arrow_udf(divide, "array<struct<day:int,before:double,after:double>>")
    located = daily.groupBy("location").agg(by_day.alias("numbers")).select("location", breaks(series).alias("breaks"))
    return located.select("location", F.explode("breaks").alias("b")).select(
        "location", F.date_add(F.lit(first), F.col("b.day")).alias("break_date"), F.col("b.before").alias("mean_before"), F.col("b.after").alias("mean_after")
    )
