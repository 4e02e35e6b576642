"""Jobs over stored container files: choose files, split and type records, report
load errors, profile and preview snapshots, and answer the dashboard's queries.

Every job takes (spark, data_dir) and returns a lazy DataFrame over
`<data_dir>/container_files.parquet`, one row per stored file. Searches and reports
run over every stored violation record (the full container), so their work grows
with the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roadlens.config import SNAPSHOT_FILES
from roadlens.operators import reports
from roadlens.schemas import RECORD_SCHEMA
from roadlens.sources import containers
from roadlens.sources.tables import read_container_files, spread

# The dashboard's default query: plates containing 7, two vehicle types, two whole tickets.
DASHBOARD_PLATE_PATTERN = "7"
DASHBOARD_VEHICLE_TYPES = ("Car", "Bus")
DASHBOARD_TICKET_TYPES = ("Red Light Violation", "Speed Limit Violation")


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_container_files(spark, data_dir)


def recent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest non-empty files of each container: ten violation files, two summary files."""
    return containers.recent_files(_files(spark, data_dir), SNAPSHOT_FILES)


def json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per JSON object record of every stored file, whatever its framing."""
    return containers.json_records(spread(_files(spark, data_dir)))


def violation_snapshot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed violation records of the ten newest violation files."""
    return containers.load_violation_snapshot(_files(spark, data_dir)).drop("rank")


def summary_snapshot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed summary rows of the two newest summary files."""
    return containers.load_summary_snapshot(_files(spark, data_dir)).drop("rank")


def full_container_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed violation records of every stored violation file."""
    return _records(spark, data_dir)


def summary_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored five-minute summaries, one row per location and window."""
    return containers.summary_history(spread(_files(spark, data_dir)))


def snapshot_load_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored files that are not valid UTF-8, which loading skips."""
    return containers.load_errors(_files(spark, data_dir))


def _snapshot_records(files: DataFrame) -> DataFrame:
    """(container, rank, path, ordinal, record) of the files each snapshot reads."""
    chosen = containers.chosen_files(files, SNAPSHOT_FILES)
    return containers.json_records(chosen, keep=["container", "rank"])


def snapshot_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per container: files read, records found and the keys present in the snapshot."""
    files = _files(spark, data_dir)
    chosen = containers.recent_files(files, SNAPSHOT_FILES)
    return reports.snapshot_profile(chosen, _snapshot_records(files), list(SNAPSHOT_FILES))


def snapshot_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first three records of each snapshot, newest file first."""
    return reports.snapshot_preview(_snapshot_records(_files(spark, data_dir)), n=3)


def latest_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures of the latest summary window."""
    return reports.latest_kpis(containers.load_summary_snapshot(_files(spark, data_dir)))


def _records(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """Every stored violation record, with the named fields or all of them."""
    schema = StructType([RECORD_SCHEMA[f] for f in fields]) if fields else RECORD_SCHEMA
    return containers.load_container(spread(_files(spark, data_dir)), "violations", schema)


def plate_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violation records whose plate matches a pattern, ignoring case."""
    found = reports.search_plate(_records(spark, data_dir, "plate_number"), "^[a-c]")
    return found.select("path", "ordinal", "plate_number")


def plate_search_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violation records whose plate contains a text literally, ignoring case."""
    found = reports.search_plate(_records(spark, data_dir, "plate_number"), "?", regex=False)
    return found.select("path", "ordinal", "plate_number")


def vehicle_type_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violation records of chosen vehicle types."""
    kept = reports.filter_vehicle_types(_records(spark, data_dir, "vehicle_type"), ["Heavy Truck", "Bus"])
    return kept.select("path", "ordinal", "vehicle_type")


def ticket_type_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violation records whose whole ticket text is a chosen type."""
    kept = reports.filter_ticket_types(_records(spark, data_dir, "ticket_type"), ["Speed Limit Violation"])
    return kept.select("path", "ordinal", "ticket_type")


def display_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violation records in the fourteen display columns."""
    return reports.display_columns(_records(spark, data_dir))


def newest_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """All violation records newest first, in the display columns."""
    return reports.newest_first(reports.display_columns(_records(spark, data_dir)))


def _dashboard_records(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """The records that the dashboard filters keep, with the filtered and the named fields, or all of them."""
    needed = ("plate_number", "vehicle_type", "ticket_type", *fields) if fields else ()
    return reports.dashboard_filter(
        _records(spark, data_dir, *dict.fromkeys(needed)), DASHBOARD_PLATE_PATTERN, DASHBOARD_VEHICLE_TYPES, DASHBOARD_TICKET_TYPES
    )


def violation_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's record table: plate search and type filters, newest first."""
    return reports.newest_first(reports.display_columns(_dashboard_records(spark, data_dir)))


def vehicle_type_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle types offered as filter choices."""
    return reports.filter_options(_records(spark, data_dir, "vehicle_type"), "vehicle_type")


def ticket_type_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticket types offered as filter choices."""
    return reports.filter_options(_records(spark, data_dir, "ticket_type"), "ticket_type")


def ticket_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and share per whole ticket text."""
    return reports.ticket_breakdown(_records(spark, data_dir, "ticket_type"))


def speed_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violation speeds counted in twenty equal bins."""
    return reports.speed_histogram(_records(spark, data_dir, "speed_kmh"), bins=20)


def filtered_ticket_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticket breakdown over the records the dashboard filters keep."""
    return reports.ticket_breakdown(_dashboard_records(spark, data_dir, "ticket_type"))


def filtered_speed_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speed histogram over the records the dashboard filters keep."""
    return reports.speed_histogram(_dashboard_records(spark, data_dir, "speed_kmh"), bins=20)


def matching_record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of records the dashboard filters keep."""
    return reports.matching_count(_dashboard_records(spark, data_dir, "ticket_type"))
