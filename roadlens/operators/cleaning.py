"""The enforcement stream's cleaning step and its violation-record branch.

Flags are taken as the producer sent them and never recomputed here: the stream
trusts its producers, and a record must look the same whether it came from the hub
or was judged in batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.config import DEFAULT_CLEANING, CleaningRules
from roadlens.schemas import RECORD_COLUMNS


def valid_reading(rules: CleaningRules = DEFAULT_CLEANING):
    """A plausible speed (NaN and null fail) and the four fields every record needs.

    Empty strings count as present; nothing is trimmed or case-folded.
    """
    speed = F.col("speed_kmh")
    return (
        (speed >= rules.min_speed)
        & (speed < rules.max_speed)
        & ~F.isnan(speed)
        & F.col("location").isNotNull()
        & F.col("vehicle_type").isNotNull()
        & F.col("lane").isNotNull()
        & F.col("traffic_light").isNotNull()
    )


def clean(df: DataFrame, rules: CleaningRules = DEFAULT_CLEANING) -> DataFrame:
    """Drop invalid readings. Faults that stay plausible (250 km/h, lanes 7-9) are kept."""
    return df.where(valid_reading(rules))


def project_clean(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Project onto the record fields (plus `keep`, e.g. a message key) and add `violation`.

    `violation` is 1 when the ticket flag is 1 and 0 otherwise, also when it is null.
    """
    keep = keep or []
    violation = F.when(F.col("traffic_violation_ticket") == 1, 1).otherwise(0)
    fields = [c for c in RECORD_COLUMNS if c != "violation"]
    return df.select(*keep, *fields, violation.alias("violation"))


def clean_records(df: DataFrame, keep: list[str] | None = None, rules: CleaningRules = DEFAULT_CLEANING) -> DataFrame:
    """`clean` then `project_clean`: the stream's cleaned rows."""
    return project_clean(clean(df, rules), keep)


def violation_records(cleaned: DataFrame) -> DataFrame:
    """Cleaned rows that carry a ticket."""
    return cleaned.where(F.col("violation") == 1)
