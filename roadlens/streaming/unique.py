"""The message stream without resent copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadlens.schemas import HUB_MESSAGE_SCHEMA

#: What is remembered between batches: bodies, and when each was last sent.
RECENT = "body string, last timestamp"
_MICROS = 1_000_000


def first_sent(messages: DataFrame, recent: DataFrame, seconds: int = 900) -> DataFrame:
    """Messages by body and time slot of `seconds`: (body, slot, sent, last, is_copy).

    `sent` has enqueued_time, partition_id and offset of the slot's first message, and `last` the time of its last one.
    All others of a slot are copies, as one with the same body came less than `seconds` before. The first is a copy if
    the body was last sent at most `seconds` before it: in the slot before, or in an earlier batch (`recent`). Slots are
    summed up in parts, so a body that is sent all the time doesn't meet in one task.
    """
    slot = F.floor(F.unix_micros("last") / (seconds * _MICROS))
    sent = messages.select("body", F.col("enqueued_time").alias("last"), F.struct("enqueued_time", "partition_id", "offset").alias("sent"))
    known = recent.select("body", "last", F.lit(None).alias("sent"))
    slots = sent.union(known).groupBy("body", slot.alias("slot")).agg(F.min("sent").alias("sent"), F.max("last").alias("last"), F.bool_or(F.col("sent").isNull()).alias("known"))
    before = F.lag("last").over(Window.partitionBy("body").orderBy("slot"))
    near = F.unix_micros("sent.enqueued_time") - F.unix_micros(before) <= seconds * _MICROS
    return slots.select("body", "slot", "sent", "last", (F.col("known") | F.coalesce(near, F.lit(False))).alias("is_copy"))


def start_unique_messages(messages: DataFrame, folder: str, checkpoint: str, seconds: int = 900, trigger: dict | None = None) -> StreamingQuery:
    """Append hub messages to `folder`, without those whose body was already sent at most `seconds` before.

    Each micro-batch has its own part of the folder, which a batch that is repeated after a failure replaces. So nothing
    is lost or written twice. Bodies of the last `seconds` are remembered for the next batch, in two tables in turn, so
    that a repeated batch still finds what the one before it left.
    """

    def write(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        recent = spark.read.schema(RECENT).parquet(f"{folder}/recent/{(number - 1) % 2}") if number else spark.createDataFrame([], RECENT)
        slots = first_sent(batch, recent, seconds).persist()
        kept = slots.where("sent IS NOT NULL AND NOT is_copy").select("sent.*", "body").select(*HUB_MESSAGE_SCHEMA.names)
        kept.write.mode("overwrite").parquet(f"{folder}/messages/batch={number}")
        newest = slots.select(F.max("last")).scalar()
        still = F.unix_micros(newest) - F.unix_micros("last") <= seconds * _MICROS
        slots.where(still).groupBy("body").agg(F.max("last").alias("last")).write.mode("overwrite").parquet(f"{folder}/recent/{number % 2}")
        slots.unpersist()

    writer = messages.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_unique_messages(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(HUB_MESSAGE_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{folder}/messages")
