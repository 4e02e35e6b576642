"""Incidents found across passages: accidents, and plates that were at two places at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

_ARABIC_DIGITS = "٠١٢٣٤٥٦٧٨٩"
_MICROS = 1_000_000


def _without_space(text: Column) -> Column:
    return F.regexp_replace(text, r"(?U)\s+", "")


def plain_plate(plate: Column) -> Column:
    """A plate without white space and letter case, with Arabic-Indic digits as 0-9."""
    return F.translate(F.upper(_without_space(plate)), _ARABIC_DIGITS, "0123456789")


def _runs(df: DataFrame, keys: list[str], start: str, end: str, gap: int) -> DataFrame:
    """Number the runs of rows per `keys`: a row more than `gap` seconds after the end of those before it starts a new one."""
    order = Window.partitionBy(*keys).orderBy(start, end)
    before = F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.unix_micros(start) - F.unix_micros("_before") > gap * _MICROS
    starts = df.withColumn("_before", before).withColumn("_starts", F.when(apart, 1).otherwise(0))
    return starts.withColumn("run", F.sum("_starts").over(order.rowsBetween(Window.unboundedPreceding, 0))).drop("_before", "_starts")


def accident_log(passages: DataFrame, gap: int = 900) -> DataFrame:
    """One row per accident: location, started_at, ended_at, reports, lanes.

    Reports are passages with accident_in_lane, a time and a location. A report at most `gap`
    seconds after the one before it at its location belongs to the same accident. `lanes` lists
    the distinct known lanes, ascending.

    Reports are first joined within each hour, so a busy intersection is spread over its
    hours. What is left of an hour are a few runs, which are then joined across hours.
    """
    reports = passages.where("accident_in_lane AND timestamp IS NOT NULL AND location IS NOT NULL")
    hour = F.floor(F.unix_seconds("timestamp") / 3600)
    times = reports.select("location", hour.alias("hour"), F.col("timestamp").alias("start"), "lane")
    parts = (
        _runs(times.withColumn("end", F.col("start")), ["location", "hour"], "start", "end", gap)
        .groupBy("location", "hour", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.count(F.lit(1)).alias("reports"), F.collect_set("lane").alias("lanes"))
    )
    return (
        _runs(parts.drop("run"), ["location"], "start", "end", gap)
        .groupBy("location", "run")
        .agg(
            F.min("start").alias("started_at"),
            F.max("end").alias("ended_at"),
            F.sum("reports").alias("reports"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("lanes")))).alias("lanes"),
        )
        .drop("run")
    )


def near_sightings(sightings: pd.DataFrame, micros: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the earlier and the later one of each two sightings of one plate at most `micros` apart.

    Rows are in order of plate and time, so once a later row is too far from one, all after it are.
    """
    plates, times = pd.factorize(sightings["plate"])[0], sightings["micros"].to_numpy()
    order = np.lexsort((times, plates))
    plates, times = plates[order], times[order]
    first, found = np.arange(len(order)), [(order[:0], order[:0])]
    for step in range(1, len(order)):
        first = first[first + step < len(order)]
        second = first + step
        near = (plates[first] == plates[second]) & (times[second] - times[first] <= micros)
        first = first[near]
        if not len(first):
            break
        found.append((order[first], order[second[near]]))
    earlier, later = zip(*found)
    return np.concatenate(earlier), np.concatenate(later)


def _pairs_as_they_come(passages: DataFrame, seconds: int, delay_seconds: float, slot_seconds: int = 6 * 3600, parts: int = 16) -> DataFrame:
    """`cloned_plates` of a stream: each pair once, as soon as both sightings have come.

    Sightings are grouped by time slot and by a part of the plates. Those at the end of a slot also go to the next one,
    where only later ones are paired with them. Of a group's sightings only those that the watermark will leave open are
    kept: the last few seconds of a slot, however long the backlog that is read at once. Calling Python costs more than
    a group of some thousand rows, so slots are hours long.
    """
    near, delay, length = seconds * _MICROS, round(delay_seconds * _MICROS), max(slot_seconds, seconds)
    slot = F.floor(F.unix_seconds("time") / length)
    last_slot = F.floor((F.unix_seconds("time") + seconds) / length)
    sightings = (
        passages.select(plain_plate(F.col("plate_number")).alias("plate"), F.col("timestamp").alias("time"), "location")
        .where((F.col("plate") != "") & F.col("time").isNotNull() & F.col("location").rlike(r"(?U)\S"))
        .select("*", F.unix_micros("time").alias("micros"), F.pmod(F.xxhash64("plate"), F.lit(parts)).alias("part"), F.explode(F.sequence(slot, last_slot)).alias("slot"))
    )
    columns = ["plate", "micros", "location"]

    def pair(key: tuple[int, int], chunks: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        watermark = 1000 * state.getCurrentWatermarkMs()
        known = pd.DataFrame(dict(zip(columns, state.get))) if state.exists else pd.DataFrame(columns=columns)
        come = pd.concat([chunk[columns] for chunk in chunks])
        # A late copy of a sighting that is no longer kept would be paired, and sent, again.
        come = come[come["micros"] >= watermark]
        rows = pd.concat([known, come]) if len(known) else come
        new = np.arange(len(rows)) >= len(known)
        once = ~rows.duplicated().to_numpy()
        rows, new = rows[once].astype({"micros": "int64"}), new[once]

        a, b = near_sightings(rows, near)
        wanted = (new[a] | new[b]) & (rows["micros"].to_numpy()[b] // (length * _MICROS) == key[0])
        first, second = rows.iloc[a[wanted]], rows.iloc[b[wanted]]
        times = [pd.to_datetime(side["micros"].to_numpy(), unit="us", utc=True) for side in (first, second)]
        if len(first):
            yield pd.DataFrame({"plate": first["plate"].to_numpy(), "first_time": times[0], "first_location": first["location"].to_numpy(), "second_time": times[1], "second_location": second["location"].to_numpy()})

        kept = rows[rows["micros"] >= max(rows["micros"].max() - delay, watermark) - near] if len(rows) else rows
        if len(kept):
            state.update(tuple(kept[column].tolist() for column in columns))
            state.setTimeoutTimestamp(max(int(kept["micros"].max() + near), watermark) // 1000 + 1)
        elif state.exists:
            state.remove()

    pairs = sightings.groupBy("slot", "part").applyInPandasWithState(
        pair,
        "plate string, first_time timestamp, first_location string, second_time timestamp, second_location string",
        "plate array<string>, micros array<bigint>, location array<string>",
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )
    # At equal times the location that sorts first comes first.
    swapped = (F.col("first_time") == F.col("second_time")) & (F.col("first_location") > F.col("second_location"))
    return pairs.where(_site("first_location") != _site("second_location")).select(
        "plate",
        "first_time",
        F.when(swapped, F.col("second_location")).otherwise(F.col("first_location")).alias("first_location"),
        "second_time",
        F.when(swapped, F.col("first_location")).otherwise(F.col("second_location")).alias("second_location"),
    )


def _site(location: str) -> Column:
    return F.lower(_without_space(F.col(location)))


def cloned_plates(passages: DataFrame, seconds: int = 60, delay_seconds: float = 60.0) -> DataFrame:
    """Pairs of sightings of one plate at different intersections at most `seconds` apart.

    Returns plate, first_time, first_location, second_time, second_location. Plates compare
    without white space and letter case, with Arabic-Indic digits read as 0-9; locations are
    different if they are so without white space and letter case. Repeated sightings count
    once. Sightings without a time, plate or location take no part. At equal times the
    location that sorts first comes first.

    Time is cut into slots of `seconds`: the later sighting is in the slot of the earlier one or
    in the next. So the join is on plate and slot, and a plate read all day is spread over its slots.

    A stream needs a watermark on `timestamp`, `delay_seconds` behind the newest passage. It is not joined, as that would
    keep every sighting of a batch three times.
    """
    if passages.isStreaming:
        return _pairs_as_they_come(passages, seconds, delay_seconds)
    sightings = (
        passages.select(plain_plate(F.col("plate_number")).alias("plate"), F.col("timestamp").alias("time"), "location")
        .where((F.col("plate") != "") & F.col("time").isNotNull() & (_without_space(F.col("location")) != ""))
        .distinct()
        .withColumn("site", _site("location"))
        .withColumn("slot", F.floor(F.unix_seconds("time") / seconds))
    )
    first = sightings.withColumn("slot", F.explode(F.array("slot", F.col("slot") + 1))).alias("a")
    second = sightings.alias("b")
    in_order = F.struct("a.time", "a.location") < F.struct("b.time", "b.location")
    near = (F.col("b.time") >= F.col("a.time")) & (F.col("b.time") <= F.col("a.time") + F.make_dt_interval(secs=F.lit(seconds)))
    pairs = first.join(second, (F.col("a.plate") == F.col("b.plate")) & (F.col("a.slot") == F.col("b.slot")) & in_order & near & (F.col("a.site") != F.col("b.site")))
    return pairs.select(
        "a.plate",
        F.col("a.time").alias("first_time"),
        F.col("a.location").alias("first_location"),
        F.col("b.time").alias("second_time"),
        F.col("b.location").alias("second_location"),
    )
