"""Enforcement rules: judge each vehicle passage.

Each rule adds or replaces columns with built-in expressions, so a chain of rules is
one projection: no shuffle, no Python, whole-stage codegen. The rules work the same
on batch tables and on streams, and compose with `DataFrame.transform`.

Text compares exactly (case and spaces matter), and a derived flag is never null:
an unknown condition counts as false.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.config import (
    DEFAULT_RULES,
    RECKLESS_LABEL,
    RED_LIGHT_LABEL,
    SEATBELT_LABEL,
    SPEEDING_LABEL,
    TICKET_SEPARATOR,
    YELLOW_LIGHT_LABEL,
    EnforcementRules,
)
from roadlens.functions.time import epoch_seconds, local_hour, local_weekday
from roadlens.schemas import EVENT_COLUMNS

def _known(flag: Column) -> Column:
    """A null condition counts as false."""
    return F.coalesce(flag, F.lit(False))


def _speed() -> Column:
    """The radar speed, with NaN treated as unknown (Spark orders NaN above every number)."""
    speed = F.col("speed_kmh")
    return F.when(~F.isnan(speed), speed)


def signal_phase(ts: Column, rules: EnforcementRules = DEFAULT_RULES) -> Column:
    """Phase of the fixed signal cycle at `ts`: Green, then Red, then Yellow."""
    timing = rules.signal
    second = F.pmod(epoch_seconds(ts), F.lit(timing.cycle))
    return (
        F.when(second < timing.green, "Green")
        .when(second < timing.green + timing.red, "Red")
        .when(second.isNotNull(), "Yellow")
    )


def with_signal_phase(df: DataFrame, rules: EnforcementRules = DEFAULT_RULES, column: str = "signal_phase") -> DataFrame:
    """Add the clock-derived signal phase, for feeds that lack the controller reading."""
    return df.withColumn(column, signal_phase(F.col("timestamp"), rules))


def is_emergency(rules: EnforcementRules = DEFAULT_RULES) -> Column:
    return _known(F.col("vehicle_type").isin(*rules.emergency_types))


def is_exempt(rules: EnforcementRules = DEFAULT_RULES) -> Column:
    """Signal offences do not apply to emergency vehicles, accidents or pedestrian crossings."""
    return is_emergency(rules) | _known(F.col("accident_in_lane")) | _known(F.col("pedestrians_crossing"))


def with_calendar(df: DataFrame, rules: EnforcementRules = DEFAULT_RULES) -> DataFrame:
    """is_weekend on local weekend days; is_rush_hour in the local evening peak of other days."""
    ts = F.col("timestamp")
    weekend = _known(local_weekday(ts, rules.time_zone).isin(*rules.weekend_days))
    hour = local_hour(ts, rules.time_zone)
    rush = ~weekend & _known((hour >= rules.rush_hour_start) & (hour < rules.rush_hour_end))
    return df.withColumns({"is_weekend": weekend, "is_rush_hour": rush})


def with_vehicle_class(df: DataFrame, rules: EnforcementRules = DEFAULT_RULES) -> DataFrame:
    return df.withColumn("is_emergency", is_emergency(rules))


def red_light(rules: EnforcementRules = DEFAULT_RULES) -> Column:
    return _known(
        (F.col("traffic_light") == "Red") & (_speed() > rules.red_light_min_speed) & ~is_exempt(rules)
    )


def yellow_light(rules: EnforcementRules = DEFAULT_RULES) -> Column:
    return _known(
        (F.col("traffic_light") == "Yellow") & (_speed() >= rules.yellow_light_min_speed) & ~is_exempt(rules)
    )


def speeding(rules: EnforcementRules = DEFAULT_RULES) -> Column:
    """Over the posted limit, below the implausible speed, and not an emergency vehicle."""
    limit = F.coalesce(F.col("speed_limit"), F.lit(rules.default_speed_limit))
    speed = _speed()
    return _known((speed > limit) & (speed < rules.implausible_speed) & ~is_emergency(rules))


def belts_apply(rules: EnforcementRules = DEFAULT_RULES) -> Column:
    vehicle = F.col("vehicle_type")
    return vehicle.isNotNull() & ~vehicle.isin(*rules.beltless_types)


def reckless(rules: EnforcementRules = DEFAULT_RULES) -> Column:
    return _known(_speed().isin(*rules.reckless_speeds))


def with_red_light(df: DataFrame, rules: EnforcementRules = DEFAULT_RULES) -> DataFrame:
    return df.withColumn("crossed_on_red", red_light(rules))


def with_yellow_light(df: DataFrame, rules: EnforcementRules = DEFAULT_RULES) -> DataFrame:
    return df.withColumn("yellow_light_violation", yellow_light(rules))


def with_speeding(df: DataFrame, rules: EnforcementRules = DEFAULT_RULES) -> DataFrame:
    return df.withColumn("speed_violation", speeding(rules))


def seatbelt_violation(rules: EnforcementRules = DEFAULT_RULES) -> Column:
    """Belts apply, not an emergency vehicle, and the belt was seen unworn (no reading: false)."""
    return _known(belts_apply(rules) & ~is_emergency(rules) & F.col("seatbelt_worn").eqNullSafe(False))


def with_seatbelt(df: DataFrame, rules: EnforcementRules = DEFAULT_RULES) -> DataFrame:
    """Blank the belt reading where belts do not apply, and flag unbelted occupants."""
    worn = F.when(belts_apply(rules), F.col("seatbelt_worn"))
    return df.withColumns({"seatbelt_worn": worn, "seatbelt_violation": seatbelt_violation(rules)})


def with_reckless(df: DataFrame, rules: EnforcementRules = DEFAULT_RULES) -> DataFrame:
    return df.withColumn("reckless_driving_anomaly", reckless(rules))


def with_sensor_anomalies(df: DataFrame, rules: EnforcementRules = DEFAULT_RULES) -> DataFrame:
    """Flag impossible speeds and lanes; keep a sensor's own fault flag where it sent one."""
    speed = F.col("speed_kmh")
    bad_speed = _known((speed < 0) | (speed >= rules.implausible_speed) | F.isnan(speed))
    lane = F.col("lane")
    bad_lane = _known(lane.isNotNull() & ~lane.isin(*rules.lanes))
    detected = F.coalesce(F.col("anomaly_detected"), bad_speed | bad_lane) if "anomaly_detected" in df.columns \
        else bad_speed | bad_lane
    return df.withColumns({"anomaly_detected": detected, "anomaly_speed": bad_speed, "anomaly_lane": bad_lane})


def ticket_labels(red: Column, yellow: Column, speed: Column, belt: Column, reckless_: Column) -> Column:
    """Labels of the offences that hold, in ticket order; empty, never null."""
    labelled = [
        (red, RED_LIGHT_LABEL),
        (yellow, YELLOW_LIGHT_LABEL),
        (speed, SPEEDING_LABEL),
        (belt, SEATBELT_LABEL),
        (reckless_, RECKLESS_LABEL),
    ]
    return F.array_compact(F.array(*[F.when(flag, F.lit(label)) for flag, label in labelled]))


def with_ticket(df: DataFrame) -> DataFrame:
    """violations, traffic_violation_ticket and ticket_type from the five offence flags."""
    flags = [
        F.col("crossed_on_red"),
        F.col("yellow_light_violation"),
        F.col("speed_violation"),
        F.col("seatbelt_violation"),
        F.col("reckless_driving_anomaly"),
    ]
    df = df.withColumn("violations", ticket_labels(*flags))
    # From the flags, so that a plan that needs no labels builds no arrays.
    has_ticket = reduce(or_, (F.coalesce(flag, F.lit(False)) for flag in flags))
    return df.withColumns(
        {
            "traffic_violation_ticket": F.when(has_ticket, 1).otherwise(0),
            "ticket_type": F.when(has_ticket, F.array_join("violations", TICKET_SEPARATOR)),
        }
    )


def enrich(df: DataFrame, rules: EnforcementRules = DEFAULT_RULES) -> DataFrame:
    """Apply every rule to observations, giving the 26-field judged passage event.

    The controller's `traffic_light` is used as read; only a feed without that
    column gets the clock-derived phase. Rules read the original belt reading, so
    seatbelt blanking happens after the flags are computed.
    """
    if "traffic_light" not in df.columns:
        df = df.withColumn("traffic_light", signal_phase(F.col("timestamp"), rules))
    for optional in ("accident_in_lane", "pedestrians_crossing", "seatbelt_worn", "anomaly_detected"):
        if optional not in df.columns:
            df = df.withColumn(optional, F.lit(None).cast("boolean"))
    judged = (
        df.transform(with_vehicle_class, rules)
        .transform(with_calendar, rules)
        .transform(with_red_light, rules)
        .transform(with_yellow_light, rules)
        .transform(with_speeding, rules)
        .transform(with_reckless, rules)
        .transform(with_seatbelt, rules)
        .transform(with_sensor_anomalies, rules)
        .transform(with_ticket)
    )
    return judged.select(*EVENT_COLUMNS)
