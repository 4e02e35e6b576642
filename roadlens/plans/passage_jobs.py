"""Jobs over roadside passages: each enforcement rule, the judged event, cleaning,
violation records, the summary, and the producer's message encoding.

Every job takes (spark, data_dir) and returns a lazy DataFrame over
`<data_dir>/passages.parquet`. Rule jobs are one scan and one projection each.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from roadlens.operators import incidents, reports, rules
from roadlens.operators.cleaning import clean_records, violation_records
from roadlens.operators.forecast import hourly_forecast
from roadlens.operators.summary import daily_report, traffic_summary, with_traffic_before
from roadlens.schemas import PASSAGE_COLUMNS
from roadlens.session import run_dir
from roadlens.sources.sinks import write_messages
from roadlens.sources.tables import read_passages, spread
from roadlens.streaming.producer import passage_messages


def _passages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_passages(spark, data_dir)


def _with_columns_after(df: DataFrame, added: list[str]) -> DataFrame:
    """The passage columns (some possibly replaced in place), then the added ones."""
    return df.select(*PASSAGE_COLUMNS, *added)


def signal_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages with the signal phase derived from the clock, for feeds without a controller reading."""
    return _with_columns_after(rules.with_signal_phase(_passages(spark, data_dir)), ["signal_phase"])


def calendar_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages flagged for the local weekend and the working-day evening rush hour."""
    return _with_columns_after(rules.with_calendar(_passages(spark, data_dir)), ["is_weekend", "is_rush_hour"])


def vehicle_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages flagged as emergency vehicles by their exact type."""
    return _with_columns_after(rules.with_vehicle_class(_passages(spark, data_dir)), ["is_emergency"])


def red_light_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages flagged for crossing on red without an exemption."""
    return _with_columns_after(rules.with_red_light(_passages(spark, data_dir)), ["crossed_on_red"])


def yellow_light_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages flagged for unsafe crossings on yellow without an exemption."""
    return _with_columns_after(rules.with_yellow_light(_passages(spark, data_dir)), ["yellow_light_violation"])


def speed_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages flagged for speeding by non-emergency vehicles below the implausible speed."""
    return _with_columns_after(rules.with_speeding(_passages(spark, data_dir)), ["speed_violation"])


def seatbelt_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages flagged for unbelted occupants, with belt readings blanked where belts do not apply."""
    return _with_columns_after(rules.with_seatbelt(_passages(spark, data_dir)), ["seatbelt_violation"])


def reckless_driving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages flagged at the exact reckless-driving speeds."""
    return _with_columns_after(rules.with_reckless(_passages(spark, data_dir)), ["reckless_driving_anomaly"])


def sensor_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages flagged for impossible speeds and lanes, keeping the sensor's own fault flag."""
    return _with_columns_after(
        rules.with_sensor_anomalies(_passages(spark, data_dir)), ["anomaly_speed", "anomaly_lane"]
    )


def tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ticket of each passage; the offence flags it is built from are not returned."""
    passages = _passages(spark, data_dir)
    flagged = passages.withColumns(
        {
            "crossed_on_red": rules.red_light(),
            "yellow_light_violation": rules.yellow_light(),
            "speed_violation": rules.speeding(),
            "seatbelt_violation": rules.seatbelt_violation(),
            "reckless_driving_anomaly": rules.reckless(),
        }
    )
    return rules.with_ticket(flagged).select(
        *PASSAGE_COLUMNS, "violations", "traffic_violation_ticket", "ticket_type"
    )


def enrich_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rule applied: the 26-field judged event of each passage."""
    return rules.enrich(_passages(spark, data_dir))


def clean_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judged passages with valid readings, plus the 0/1 violation column."""
    return clean_records(rules.enrich(_passages(spark, data_dir)))


def violation_records_from_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judged, cleaned passages that carry a ticket."""
    return violation_records(clean_passages(spark, data_dir))


def traffic_summary_from_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location and five-minute window: vehicles, speed, distinct plates and offences."""
    return traffic_summary(clean_passages(spark, data_dir))


def location_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per intersection and local day: vehicles, mean speed, distinct plates and offences."""
    return daily_report(clean_passages(spark, data_dir))


def tickets_in_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticket with the traffic of the latest five-minute window before it."""
    cleaned = clean_passages(spark, data_dir)
    tickets = violation_records(cleaned).select("plate_number", "timestamp", "location", "speed_kmh", "ticket_type")
    return with_traffic_before(tickets, traffic_summary(cleaned))


def passage_message_producer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every passage and write it as one JSON message to a message folder.

    Returns the folder's messages (column `value`). `streaming.producer` does the
    same continuously, to a folder or a Kafka topic.
    """
    folder = run_dir(spark, "passage_messages") + "/messages"
    write_messages(passage_messages(spread(_passages(spark, data_dir))), folder)
    return spark.read.text(folder)


def repeat_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plates ticketed at two or more intersections on the same local day."""
    return reports.repeat_offenders(violation_records_from_passages(spark, data_dir))


def accident_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents per intersection: when each began and ended, its lanes and its reports."""
    return incidents.accident_log(_passages(spark, data_dir))


def cloned_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plates read at two different intersections within one minute."""
    return incidents.cloned_plates(_passages(spark, data_dir))


def traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly vehicles per intersection in the week from 27 April 2026, predicted from the three weeks before."""
    learn_from, start = (datetime(2026, 4, day, tzinfo=timezone.utc) for day in (6, 27))
    return hourly_forecast(clean_passages(spark, data_dir), learn_from, start)
