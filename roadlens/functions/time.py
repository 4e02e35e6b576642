"""Time expressions that do not depend on the session time zone.

Local calendar fields are computed from the epoch value of the local wall clock, so a
job gives the same answer whatever `spark.sql.session.timeZone` a cluster runs with.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_SECOND = 1_000_000
_SECONDS_PER_HOUR = 3_600
_SECONDS_PER_DAY = 86_400


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 UTC, rounded down (also before 1970)."""
    return F.unix_seconds(ts)


def local_epoch_seconds(ts: Column, time_zone: str) -> Column:
    """Seconds since 1970-01-01 00:00 of the wall clock in `time_zone` (daylight saving followed)."""
    return F.unix_seconds(F.from_utc_timestamp(ts, time_zone))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / _SECONDS_PER_DAY).cast("int"))


def local_date(ts: Column, time_zone: str) -> Column:
    """The calendar date of the wall clock in `time_zone`."""
    return F.date_from_unix_date(F.floor(local_epoch_seconds(ts, time_zone) / _SECONDS_PER_DAY).cast("int"))


def local_hour(ts: Column, time_zone: str) -> Column:
    return F.pmod(F.floor(local_epoch_seconds(ts, time_zone) / _SECONDS_PER_HOUR), F.lit(24))


def local_weekday(ts: Column, time_zone: str) -> Column:
    """Local day of the week, Monday = 0 ... Sunday = 6 (1970-01-01 was a Thursday)."""
    days = F.floor(local_epoch_seconds(ts, time_zone) / _SECONDS_PER_DAY)
    return F.pmod(days + F.lit(3), F.lit(7))


def tumbling_window(ts: Column, duration: str = "5 minutes", closed: str = "right") -> Column:
    """The tumbling window of `ts`, as Spark's window struct with exact bounds.

    Spark's windows are left-closed: [start, end). For right-closed windows
    (start, end] the window is offset by one microsecond, the resolution of
    timestamps, so a reading exactly on a boundary ends that window. Use
    `window_bounds` to get the round start and end. The expression is Spark's own
    `window`, so a watermark on `ts` still closes windows in a stream.
    """
    if closed == "left":
        return F.window(ts, duration)
    if closed == "right":
        return F.window(ts, duration, duration, "1 microsecond")
    raise ValueError(f"closed must be 'left' or 'right', not {closed!r}")


def window_bounds(window: Column, closed: str = "right") -> tuple[Column, Column]:
    """Round (window_start, window_end) of a struct made by `tumbling_window`."""
    if closed == "left":
        return window.start, window.end
    shift = F.expr("INTERVAL 1 MICROSECOND")
    return window.start - shift, window.end - shift
