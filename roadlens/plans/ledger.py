"""The ledger of charged passages: one entry per ticketed passage, however often its message was resent.

A ledger folder holds three tables. `messages` has every chargeable violation record once by its
message key, `ledger` the entries made from them, and `review` the records that can't be charged.
Charging new messages adds those not stored yet, and then makes the entries of their dates anew from all
stored records. So the ledger depends neither on how messages are divided into runs nor on the runs' order,
and a run that failed is repaired by running it again. One run at a time may write to a folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructType

from roadlens.functions.time import utc_date
from roadlens.operators.cleaning import clean_records, violation_records
from roadlens.schemas import HUB_MESSAGE_SCHEMA, MESSAGE_KEY, RECORD_SCHEMA
from roadlens.session import run_dir
from roadlens.sources.messages import decode_messages
from roadlens.sources.tables import read_hub_messages, spread

PASSAGE_KEY = ["plate_number", "timestamp", "location"]
_SENT = [*MESSAGE_KEY, "enqueued_time"]
_CHARGED = ["vehicle_type", "speed_kmh", "speed_limit", "lane", "traffic_light", "violations", "ticket_type"]
LEDGER_COLUMNS = [*PASSAGE_KEY, *_SENT, *_CHARGED, "times_sent"]

_RECORD = StructType([*(HUB_MESSAGE_SCHEMA[c] for c in _SENT), *(RECORD_SCHEMA[c] for c in (*PASSAGE_KEY, *_CHARGED))])
_STORED = StructType(_RECORD.fields).add("event_date", DateType())
_ENTRY = StructType([_RECORD[c] for c in LEDGER_COLUMNS[:-1]]).add("times_sent", LongType())


def _append_new(records: DataFrame, path: str, schema: StructType, among: Column | None = None) -> None:
    """Append the records whose message isn't in the table yet; `among` tells where in the table it could be."""
    spark, dated = records.sparkSession, ["event_date"] if "event_date" in schema.names else []
    # An append of no rows creates the table, so that its first run can read it.
    spark.createDataFrame([], schema).write.mode("append").partitionBy(*dated).parquet(path)
    stored = spark.read.schema(schema).parquet(path)
    if among is not None:
        stored = stored.where(among)
    new = records.dropDuplicates(MESSAGE_KEY).join(stored.select(*MESSAGE_KEY), MESSAGE_KEY, "left_anti").select(*schema.names)
    gathered = new.hint("rebalance", *map(F.col, dated)) if dated else new
    gathered.write.mode("append").partitionBy(*dated).parquet(path)


def ledger_entries(records: DataFrame) -> DataFrame:
    """One row per passage: its earliest accepted message, and how many messages reported it."""
    sent, rest = F.struct("enqueued_time", *MESSAGE_KEY), F.struct(*_SENT, *_CHARGED)
    entries = records.groupBy(*PASSAGE_KEY).agg(F.min_by(rest, sent).alias("first"), F.count(F.lit(1)).alias("times_sent"))
    return entries.select(*PASSAGE_KEY, "first.*", "times_sent").select(*LEDGER_COLUMNS)


def charge(records: DataFrame, folder: str) -> None:
    """Merge violation records, with their message key and enqueued_time, into the ledger in `folder`.

    Records without a time or a readable plate go to the review table. The records are computed once and saved. Of the
    ledger's history only their dates are read, as a message that is sent again reports the same time.
    """
    spark = records.sparkSession
    chargeable = F.col("timestamp").isNotNull() & F.coalesce(F.regexp_replace("plate_number", r"(?U)\s+", "") != "", F.lit(False))
    incoming = run_dir(spark, "violation_ledger_incoming")
    records.select(*_RECORD.names, F.when(chargeable, utc_date(F.col("timestamp"))).alias("event_date")).write.parquet(incoming)
    records = spark.read.schema(_STORED).parquet(incoming)
    day = F.unix_date("event_date")
    touched = day.isin([row.day for row in records.where("event_date IS NOT NULL").select(day.alias("day")).distinct().collect()])
    _append_new(records.where("event_date IS NULL"), f"{folder}/review", _RECORD)
    _append_new(records.where("event_date IS NOT NULL"), f"{folder}/messages", _STORED, touched)
    stored = spark.read.schema(_STORED).parquet(f"{folder}/messages").where(touched)
    (
        ledger_entries(stored)
        .withColumn("event_date", utc_date(F.col("timestamp")))
        .hint("rebalance", F.col("event_date"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_date")
        .parquet(f"{folder}/ledger")
    )


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_ENTRY).parquet(f"{folder}/ledger").select(*LEDGER_COLUMNS)


def read_review(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_RECORD).parquet(f"{folder}/review")


def message_violations(messages: DataFrame) -> DataFrame:
    """The violation records of hub messages, with their message key and enqueued_time."""
    return violation_records(clean_records(decode_messages(messages, keep=_SENT), keep=_SENT))


def violation_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charge every ticketed passage of the hub messages once, in a new ledger."""
    folder = run_dir(spark, "violation_ledger")
    charge(message_violations(spread(read_hub_messages(spark, data_dir))), folder)
    return read_ledger(spark, folder)
