"""Search and report queries over violation records and summaries.

These answer the dashboard's questions with distributed plans: filters are plain
predicates (pushed into scans where the source allows), option lists and
breakdowns are aggregations, and global figures (a total, the least and greatest
speed) are scalar subqueries that Spark runs as their own small job and feeds to
the main plan as a constant. Nothing is collected to the driver.

Filters are no-ops when their parameter is empty or their column is absent, so a
snapshot with missing columns still answers every query.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.time import local_date
from roadlens.schemas import DISPLAY_COLUMNS


def search_plate(df: DataFrame, pattern: str, regex: bool = True) -> DataFrame:
    """Keep rows whose plate matches `pattern` anywhere, ignoring case (Unicode letters included).

    With `regex=True` the pattern is a Java regular expression; otherwise it is
    literal text. A null plate never matches.
    """
    if not pattern or "plate_number" not in df.columns:
        return df
    plate = F.col("plate_number")
    if regex:
        return df.where(plate.rlike("(?iu)" + pattern))
    return df.where(F.lower(plate).contains(pattern.lower()))


def filter_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Keep rows whose `column` equals one of `values` exactly (whole string)."""
    if not values or column not in df.columns:
        return df
    return df.where(F.col(column).isin(*values))


def filter_vehicle_types(df: DataFrame, values: Sequence[str]) -> DataFrame:
    return filter_values(df, "vehicle_type", values)


def filter_ticket_types(df: DataFrame, values: Sequence[str]) -> DataFrame:
    """Whole-string test: a ticket with a second offence does not match a single offence."""
    return filter_values(df, "ticket_type", values)


def dashboard_filter(
    df: DataFrame, plate_pattern: str = "", vehicle_types: Sequence[str] = (), ticket_types: Sequence[str] = ()
) -> DataFrame:
    """The dashboard's three filters, combined with AND."""
    return (
        df.transform(search_plate, plate_pattern)
        .transform(filter_vehicle_types, vehicle_types)
        .transform(filter_ticket_types, ticket_types)
    )


def display_columns(df: DataFrame) -> DataFrame:
    """The display columns that exist, in display order."""
    return df.select(*[c for c in DISPLAY_COLUMNS if c in df.columns])


def newest_first(df: DataFrame) -> DataFrame:
    """Newest records first (null times last), then by plate; unsorted without a timestamp.

    A sort over the whole table first samples its input to divide it into ranges, and then reads it again. The rows are
    dealt out before that, so both read the shuffled rows and nothing beneath, such as parsing, is done twice.
    """
    if "timestamp" not in df.columns:
        return df
    order = [F.col("timestamp").desc_nulls_last()]
    if "plate_number" in df.columns:
        order.append(F.col("plate_number").asc_nulls_last())
    return df.hint("rebalance").orderBy(*order)


def filter_options(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-null values of `column`, exactly as stored; empty when the column is absent."""
    if column not in df.columns:
        return df.sparkSession.createDataFrame([], f"{column} string")
    return df.select(column).where(F.col(column).isNotNull()).distinct()


def ticket_breakdown(df: DataFrame) -> DataFrame:
    """Records per whole ticket text and each text's share of all ticketed records."""
    counts = df.where(F.col("ticket_type").isNotNull()).groupBy("ticket_type").agg(F.count(F.lit(1)).alias("count"))
    total = counts.select(F.sum("count")).scalar()
    return counts.select("ticket_type", "count", (F.col("count") / total).alias("share"))


def speed_histogram(df: DataFrame, bins: int = 20, column: str = "speed_kmh") -> DataFrame:
    """Counts of speeds in `bins` equal bins from the least to the greatest speed.

    Bin b (1-based) covers [lo + (b-1)w, lo + bw) with w = (hi - lo) / bins; the
    greatest value goes in the last bin, and when lo = hi every value is in bin 1.
    Null and NaN speeds are skipped; empty bins give no row.

    The records are first counted per distinct speed (a partial aggregate, so the
    shuffle carries at most one row per speed and task). lo and hi are a scalar
    subquery over those counts, and the bins are summed from them, so the records
    are read once and the global figures come from a small table.
    """
    speed = F.col(column)
    per_speed = (
        df.where(speed.isNotNull() & ~F.isnan(speed))
        .groupBy(speed.cast("double").alias("v"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    bounds = per_speed.select(F.struct(F.min("v").alias("lo"), F.max("v").alias("hi"))).scalar()
    lo, hi = bounds["lo"], bounds["hi"]
    width = (hi - lo) / F.lit(bins)
    index = F.when(width > 0, F.least(F.floor((F.col("v") - lo) / width) + 1, F.lit(bins))).otherwise(1)
    counted = per_speed.groupBy(index.cast("int").alias("bin")).agg(F.sum("n").alias("count"))
    return counted.select(
        "bin",
        (lo + (F.col("bin") - 1) * width).alias("bin_start"),
        (lo + F.col("bin") * width).alias("bin_end"),
        "count",
    )


def matching_count(df: DataFrame) -> DataFrame:
    """One row with the number of records: `matching`, 0 when there are none."""
    return df.agg(F.count(F.lit(1)).alias("matching"))


def profile(df: DataFrame) -> DataFrame:
    """One row: the number of rows of a table or snapshot, and its column names."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        "rows", F.array(*[F.lit(c) for c in df.columns]).cast("array<string>").alias("columns")
    )


def latest_kpis(summaries: DataFrame) -> DataFrame:
    """Headline figures of the latest summary window, one row (none for no summaries).

    The latest row has the greatest window_end (nulls last), ties broken by location
    (nulls last), then by file rank and ordinal when present. Missing values, and
    columns the snapshot lacks, get the display defaults: location Unknown, counts 0,
    average speed 0. The average is
    rounded to one decimal, half to even on its decimal value. No freshness check.
    Spark plans order-by-limit-1 as a per-partition top-1 and a final merge.
    """
    needed = {
        "location": "string",
        "window_end": "timestamp",
        "total_vehicles": "bigint",
        "avg_speed": "double",
        "total_violation_count": "bigint",
    }
    summaries = summaries.withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in needed.items() if name not in summaries.columns}
    )
    order = [F.col("window_end").desc_nulls_last(), F.col("location").asc_nulls_last()]
    order += [F.col(c).asc_nulls_last() for c in ("rank", "ordinal") if c in summaries.columns]
    latest = summaries.orderBy(*order).limit(1)
    return latest.select(
        F.coalesce(F.col("location"), F.lit("Unknown")).alias("location"),
        F.coalesce(F.col("total_vehicles"), F.lit(0).cast("bigint")).alias("total_vehicles"),
        F.bround(F.coalesce(F.col("avg_speed"), F.lit(0.0)), 1).alias("avg_speed"),
        F.coalesce(F.col("total_violation_count"), F.lit(0).cast("bigint")).alias("total_violation_count"),
        F.col("window_end"),
    )


def snapshot_profile(chosen: DataFrame, records: DataFrame, containers: Sequence[str]) -> DataFrame:
    """Per container: files read, records found and the sorted distinct top-level keys.

    `chosen` holds (container, path) of the files read and `records` holds
    (container, record). Every container in `containers` gets a row, also when it
    had no files. Records are read once: each record becomes one row per key (one
    row for a record without keys), a first aggregation by (container, key) counts
    records at their first key and dedupes keys, and a second one per container
    sums and lists them, so no task gathers a container's records.
    """
    spark = chosen.sparkSession
    names = spark.createDataFrame([(c,) for c in containers], "container string")
    files = chosen.groupBy("container").agg(F.count(F.lit(1)).alias("files_read"))
    keyed = records.select("container", F.posexplode_outer(F.json_object_keys("record")).alias("pos", "key"))
    first_key = F.col("pos").isNull() | (F.col("pos") == 0)
    per_key = keyed.groupBy("container", "key").agg(F.count_if(first_key).alias("records"))
    per_container = per_key.groupBy("container").agg(
        F.sum("records").alias("record_count"),
        F.array_sort(F.collect_list("key")).alias("columns"),
    )
    return (
        names.join(files, "container", "left")
        .join(per_container, "container", "left")
        .select(
            "container",
            F.coalesce("files_read", F.lit(0).cast("bigint")).alias("files_read"),
            F.coalesce("record_count", F.lit(0).cast("bigint")).alias("record_count"),
            F.coalesce("columns", F.array().cast("array<string>")).alias("columns"),
        )
    )


def snapshot_preview(records: DataFrame, n: int = 3) -> DataFrame:
    """First `n` records of each container's snapshot, newest file first, then in file order.

    `records` holds (container, rank, path, ordinal, record). The ranking becomes a
    per-partition top-n before the shuffle, so a container's records are never
    gathered in one task.
    """
    order = Window.partitionBy("container").orderBy(F.asc("rank"), F.asc("ordinal"))
    return (
        records.withColumn("position", F.row_number().over(order))
        .where(F.col("position") <= n)
        .select("container", F.col("position").cast("int").alias("position"), "path", "ordinal", "record")
    )


def repeat_offenders(records: DataFrame, time_zone: str = "Africa/Cairo", min_locations: int = 2) -> DataFrame:
    """Plates ticketed at `min_locations` or more intersections on one local day.

    Returns (plate_number, local_date, locations, tickets), where `locations`
    counts distinct intersections and `tickets` counts records. Unread plates
    (null or empty) are left out. The distinct count is planned as two partial
    aggregations, by (plate, day, location) and then by (plate, day), so a plate
    seen very often is pre-aggregated before each shuffle.
    """
    plate = F.col("plate_number")
    day = local_date(F.col("timestamp"), time_zone)
    return (
        records.where(plate.isNotNull() & (plate != "") & F.col("timestamp").isNotNull())
        .groupBy("plate_number", day.alias("local_date"))
        .agg(F.count_distinct("location").alias("locations"), F.count(F.lit(1)).alias("tickets"))
        .where(F.col("locations") >= min_locations)
    )
