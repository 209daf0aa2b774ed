"""Ingest the readings topic into named tables, with figures of every batch.

Rows of a batch lie in partitions of its own. If a run stops between writing a batch and recording the
stream's progress, the batch comes again and replaces these partitions: nothing is lost, repeated or
counted twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from airlake import schemas
from airlake.plans.warehouse import Warehouse
from airlake.streaming.messages import classified_readings

STREAM_TABLE, REJECTS, LOAD_LOG = "raw_measurements_stream", "raw_message_rejects", "stream_load_log"
EVENT_DATE, BATCH = StructField("event_date", DateType()), StructField("batch", LongType())
STREAM_SCHEMA = StructType([*schemas.RAW_MEASUREMENTS_STREAM.fields, EVENT_DATE, BATCH])
LOG_SCHEMA = StructType(
    [StructField("outcome", StringType()), EVENT_DATE, StructField("reason", StringType()), StructField("messages", LongType()), BATCH]
)
WRITTEN, REJECTED, TOTAL = "written", "rejected", "total_written"


def run_to_end(messages: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None]) -> None:
    """Hand each batch of what the topic holds to ``handle``, starting after the progress kept in ``checkpoint``."""
    stream = messages.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    stream.trigger(availableNow=True).start().awaitTermination()


def set_aside_rejects(wh: Warehouse, read: DataFrame, batch: int) -> None:
    """Keep the messages of ``read`` (as ``classified_readings`` gives them) that could not be decoded."""
    rejects = read.where(F.col("reason").isNotNull()).select("partition", "offset", "reason", "raw", F.lit(batch).alias("batch"))
    wh.create_table(REJECTS, StructType([*rejects.schema.fields[:-1], BATCH]), ("batch",))
    wh.insert(REJECTS, rejects, mode="replace_partitions")


def ingest_tables(wh: Warehouse, messages: DataFrame, checkpoint: str, consumed_at: dt.datetime | str | None = None) -> None:
    """Drain a stream of topic messages into the stream table, the rejects and the load log.

    The tables are made if they are absent. Each message is decoded once. The log has, per batch, the messages
    written by event date and those rejected by reason.
    """
    wh.create_table(STREAM_TABLE, STREAM_SCHEMA, ("event_date", "batch"))
    wh.create_table(LOAD_LOG, LOG_SCHEMA, ("batch",))

    def write(arrived: DataFrame, batch: int) -> None:
        read = classified_readings(arrived, consumed_at).withColumns(
            {"event_date": F.to_date("datetime_utc"), "batch": F.lit(batch)}
        ).persist()
        wh.insert(STREAM_TABLE, read.where(F.col("reason").isNull()), mode="replace_partitions")
        set_aside_rejects(wh, read, batch)
        outcome = F.when(F.col("reason").isNull(), WRITTEN).otherwise(REJECTED)
        day = F.when(F.col("reason").isNull(), F.col("event_date"))
        figures = read.groupBy(outcome.alias("outcome"), day.alias("event_date"), "reason", "batch")
        wh.insert(LOAD_LOG, figures.agg(F.count(F.lit(1)).alias("messages")), mode="replace_partitions")
        read.unpersist()

    run_to_end(messages, checkpoint, write)


def stream_load_summary(log: DataFrame) -> DataFrame:
    """Messages written per event date and in total, and rejected per reason, over all batches of the load log."""
    messages = F.coalesce(F.sum("messages"), F.lit(0)).alias("messages")
    groups = log.groupBy("outcome", "event_date", "reason").agg(messages)
    total = log.where(F.col("outcome") == WRITTEN).agg(messages)
    none = F.lit(None)
    return groups.unionByName(
        total.select(F.lit(TOTAL).alias("outcome"), none.cast("date").alias("event_date"), none.cast("string").alias("reason"), "messages")
    )
