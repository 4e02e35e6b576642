"""Schemas of the tables and records the engine reads and writes.

Every field is nullable: producers, cameras and storage files may leave any value out.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(fields: list[tuple[str, DataType]]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# A camera/radar observation of one vehicle passing a signalled intersection.
PASSAGE_FIELDS: list[tuple[str, DataType]] = [
    ("plate_number", StringType()),
    ("timestamp", TimestampType()),
    ("location", StringType()),
    ("vehicle_type", StringType()),
    ("weight_tons", DoubleType()),
    ("speed_kmh", DoubleType()),
    ("speed_limit", IntegerType()),
    ("lane", IntegerType()),
    ("traffic_light", StringType()),
    ("accident_in_lane", BooleanType()),
    ("pedestrians_crossing", BooleanType()),
    ("seatbelt_worn", BooleanType()),
    ("anomaly_detected", BooleanType()),
]
PASSAGE_SCHEMA = _struct(PASSAGE_FIELDS)
PASSAGE_COLUMNS = [name for name, _ in PASSAGE_FIELDS]

# A judged passage: the 26-field event a roadside producer sends to the hub.
EVENT_FIELDS: list[tuple[str, DataType]] = [
    ("plate_number", StringType()),
    ("timestamp", TimestampType()),
    ("location", StringType()),
    ("vehicle_type", StringType()),
    ("is_emergency", BooleanType()),
    ("weight_tons", DoubleType()),
    ("speed_kmh", DoubleType()),
    ("speed_limit", IntegerType()),
    ("lane", IntegerType()),
    ("traffic_light", StringType()),
    ("is_weekend", BooleanType()),
    ("is_rush_hour", BooleanType()),
    ("accident_in_lane", BooleanType()),
    ("pedestrians_crossing", BooleanType()),
    ("crossed_on_red", BooleanType()),
    ("yellow_light_violation", BooleanType()),
    ("speed_violation", BooleanType()),
    ("seatbelt_worn", BooleanType()),
    ("seatbelt_violation", BooleanType()),
    ("anomaly_detected", BooleanType()),
    ("anomaly_speed", BooleanType()),
    ("anomaly_lane", BooleanType()),
    ("reckless_driving_anomaly", BooleanType()),
    ("violations", ArrayType(StringType(), True)),
    ("traffic_violation_ticket", IntegerType()),
    ("ticket_type", StringType()),
]
EVENT_SCHEMA = _struct(EVENT_FIELDS)
EVENT_COLUMNS = [name for name, _ in EVENT_FIELDS]

# A clean reading / violation record: the event without the two fault flags, plus `violation`.
RECORD_FIELDS: list[tuple[str, DataType]] = [
    (name, dtype) for name, dtype in EVENT_FIELDS if name not in ("anomaly_speed", "anomaly_lane")
] + [("violation", IntegerType())]
RECORD_SCHEMA = _struct(RECORD_FIELDS)
RECORD_COLUMNS = [name for name, _ in RECORD_FIELDS]

# One location and five-minute window of the traffic summary.
SUMMARY_FIELDS: list[tuple[str, DataType]] = [
    ("location", StringType()),
    ("window_start", TimestampType()),
    ("window_end", TimestampType()),
    ("total_vehicles", LongType()),
    ("avg_speed", DoubleType()),
    ("total_violation_count", LongType()),
    ("distinct_plate_count", LongType()),
    ("red_light_violation_count", LongType()),
    ("yellow_light_violation_count", LongType()),
    ("speed_violation_count", LongType()),
    ("seatbelt_violation_count", LongType()),
    ("reckless_driving_anomaly_count", LongType()),
]
SUMMARY_SCHEMA = _struct(SUMMARY_FIELDS)
SUMMARY_COLUMNS = [name for name, _ in SUMMARY_FIELDS]

# The record table of the dashboard, in display order.
DISPLAY_COLUMNS = [
    "timestamp",
    "plate_number",
    "vehicle_type",
    "speed_kmh",
    "speed_limit",
    "ticket_type",
    "crossed_on_red",
    "yellow_light_violation",
    "speed_violation",
    "seatbelt_violation",
    "reckless_driving_anomaly",
    "lane",
    "traffic_light",
    "location",
]

# One message on the producer hub, as a message-hub connector exposes it.
HUB_MESSAGE_SCHEMA = _struct(
    [
        ("partition_id", IntegerType()),
        ("offset", LongType()),
        ("enqueued_time", TimestampType()),
        ("body", StringType()),
    ]
)
MESSAGE_KEY = ["partition_id", "offset"]

# One stored file of a storage container.
CONTAINER_FILE_SCHEMA = _struct(
    [
        ("path", StringType()),
        ("container", StringType()),
        ("modified_at", TimestampType()),
        ("size", LongType()),
        ("content", BinaryType()),
    ]
)
