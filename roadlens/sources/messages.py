"""Hub messages: decode JSON bodies into passage events, quarantine the rest, encode events.

A message hub connector (Kafka, or an Event Hubs endpoint through its Kafka
interface) delivers rows of (partition, offset, enqueue time, body). Decoding is a
single projection over those rows, so it is the same code in batch and in a stream,
and it scales with the number of hub partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadlens.functions.json_text import is_json_object, read_json_object
from roadlens.functions.planning import compute_once
from roadlens.functions.lenient import raw_schema, typed_fields
from roadlens.schemas import EVENT_COLUMNS, EVENT_SCHEMA, HUB_MESSAGE_SCHEMA, MESSAGE_KEY

# Options of the JSON text the engine writes: nulls kept, microseconds and the zone offset kept.
JSON_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def json_write_options(time_zone: str = "UTC") -> dict[str, str]:
    return {"ignoreNullFields": "false", "timestampFormat": JSON_TIME_FORMAT, "timeZone": time_zone}


def decode_messages(messages: DataFrame, schema: StructType = EVENT_SCHEMA, keep: list[str] | None = None) -> DataFrame:
    """One typed event per message whose body is a JSON object, keyed by partition and offset.

    Resent messages stay separate rows. Bodies that are not one JSON object are left
    to `quarantine_messages`; together the two account for every message once.
    """
    keep = MESSAGE_KEY if keep is None else keep
    parsed = compute_once(messages.select(*keep, "body"), keep, {"_raw": read_json_object(F.col("body"), raw_schema(schema))})
    return parsed.where(F.col("_raw").isNotNull()).select(*keep, *typed_fields(F.col("_raw"), schema))


def quarantine_messages(messages: DataFrame) -> DataFrame:
    """Messages whose body is not one complete JSON object, copied unchanged for inspection."""
    columns = ["partition_id", "offset", "enqueued_time", "body"]
    return messages.select(*columns).where(~is_json_object(F.col("body")))


def to_messages(
    events: DataFrame,
    time_zone: str = "Africa/Cairo",
    columns: list[str] | None = None,
    keep: list[str] | None = None,
) -> DataFrame:
    """One JSON object per row in column `value` (after the `keep` columns), for a message or text sink.

    Nulls are written as null, arrays as arrays, flags as true/false, and times as
    ISO 8601 in `time_zone` with six fraction digits and the offset. Non-ASCII
    text is written as UTF-8.
    """
    columns = columns or EVENT_COLUMNS
    value = F.to_json(F.struct(*columns), json_write_options(time_zone))
    return events.select(*(keep or []), value.alias("value"))


def read_event_stream(
    spark: SparkSession, source_format: str, options: dict[str, str], schema: StructType = HUB_MESSAGE_SCHEMA
) -> DataFrame:
    """Open a live hub as a stream of (partition_id, offset, enqueued_time, body).

    For `kafka` the connector's (partition, offset, timestamp, value) columns are
    renamed. Any other format (a landing folder of Parquet or JSON files, say) is
    read with `schema`, which must hold the hub message columns.
    """
    reader = spark.readStream.format(source_format).options(**options)
    if source_format != "kafka":
        reader = reader.schema(schema)
    stream = reader.load()
    if source_format == "kafka":
        stream = stream.select(
            F.col("partition").alias("partition_id"),
            F.col("offset"),
            F.col("timestamp").alias("enqueued_time"),
            F.col("value").cast("string").alias("body"),
        )
    return stream
