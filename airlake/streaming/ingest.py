"""Restartable ingest of the readings topic into the day-partitioned stream table.

Two file-sink queries share one source definition: decoded readings go to the
stream table partitioned by the UTC date of ``datetime_utc`` (late readings
land in their event day), undecodable messages go to a rejects table.  The
file sink commits a batch's files and its source offsets together in the
checkpoint, so a restart on the same checkpoint neither loses nor repeats a
message, and a stopped query leaves only committed batches visible.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StructField, StructType

from airlake import schemas
from airlake.streaming.messages import message_rejects, stream_readings

PARTITION_COLUMN = "event_date"


def read_message_stream(
    spark: SparkSession,
    fmt: str = "kafka",
    path: str | None = None,
    options: Mapping[str, str] | None = None,
    max_per_trigger: int | None = None,
) -> DataFrame:
    """The topic as a stream from its earliest record.

    Kafka: pass ``kafka.bootstrap.servers`` and ``subscribe`` in ``options``;
    ``max_per_trigger`` caps offsets per batch.  A file-backed topic: pass
    ``path``; ``max_per_trigger`` caps files per batch.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        opts.setdefault("startingOffsets", "earliest")
        if max_per_trigger:
            opts["maxOffsetsPerTrigger"] = str(max_per_trigger)
        return spark.readStream.format("kafka").options(**opts).load()
    if path is None:
        raise ValueError("a file-backed topic needs a path")
    if max_per_trigger:
        opts["maxFilesPerTrigger"] = str(max_per_trigger)
    return spark.readStream.format(fmt).schema(schemas.TOPIC_MESSAGES).options(**opts).load(path)


def stream_table_rows(messages: DataFrame, consumed_at: dt.datetime | str | None = None) -> DataFrame:
    """Stream table rows plus the event_date partition column."""
    rows = stream_readings(messages, consumed_at)
    return rows.withColumn(PARTITION_COLUMN, F.to_date("datetime_utc"))


@dataclass
class IngestRun:
    """The two queries of one ingest session."""

    readings: StreamingQuery
    rejects: StreamingQuery

    @property
    def queries(self) -> tuple[StreamingQuery, StreamingQuery]:
        return (self.readings, self.rejects)

    def await_termination(self) -> None:
        for q in self.queries:
            q.awaitTermination()

    def stop(self) -> None:
        for q in self.queries:
            q.stop()

    def committed_batches(self) -> int:
        """Batches the readings query has committed in this session."""
        return sum(1 for p in self.readings.recentProgress if p.get("numInputRows", 0) >= 0)


def start_ingest(
    messages: DataFrame,
    table_path: str,
    rejects_path: str,
    checkpoint: str,
    consumed_at: dt.datetime | str | None = None,
    drain: bool = True,
    processing_time: str = "15 seconds",
) -> IngestRun:
    """Start the readings and rejects queries on ``checkpoint`` (one sub-folder each).

    ``drain=True`` processes everything available and stops (availableNow);
    otherwise the queries trigger every ``processing_time``, each batch capped
    by the source's per-trigger limit.
    """

    def start(df: DataFrame, path: str, name: str, partition: bool) -> StreamingQuery:
        writer = (
            df.writeStream.format("parquet")
            .outputMode("append")
            .option("path", path)
            .option("checkpointLocation", f"{checkpoint.rstrip('/')}/{name}")
        )
        if partition:
            writer = writer.partitionBy(PARTITION_COLUMN)
        writer = writer.trigger(availableNow=True) if drain else writer.trigger(processingTime=processing_time)
        return writer.start()

    readings = start(stream_table_rows(messages, consumed_at), table_path, "readings", True)
    rejects = start(message_rejects(messages), rejects_path, "rejects", False)
    return IngestRun(readings, rejects)


def run_batches(run: IngestRun, batches: int) -> None:
    """Let a session commit at least ``batches`` batches, then stop it; it ends sooner if the topic does.

    Stopping may interrupt a batch in flight; its files are not committed and
    the next session on the checkpoint redoes it.
    """
    while run.readings.isActive:
        done = [p for p in run.readings.recentProgress if p.get("numInputRows", 0) > 0]
        if len(done) >= batches:
            break
        time.sleep(0.2)
    failure = run.readings.exception()
    run.stop()
    if failure is not None:
        raise failure


def read_stream_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The stream table as committed by the sink (its metadata log decides which files count)."""
    schema = StructType([*schemas.RAW_MEASUREMENTS_STREAM.fields, StructField(PARTITION_COLUMN, DateType())])
    return spark.read.schema(schema).parquet(table_path).select(*schemas.STREAM_COLUMNS)


def rows_written(spark: SparkSession, table_path: str) -> int:
    """Total rows the sink has committed to the stream table."""
    return read_stream_table(spark, table_path).count()


@dataclass(frozen=True)
class StreamTables:
    """Where one ingest writes: stream table, rejects table and checkpoint root."""

    table_path: str
    rejects_path: str
    checkpoint: str


def ingest_topic(
    spark: SparkSession,
    messages: DataFrame,
    tables: StreamTables,
    consumed_at: dt.datetime | str | None = None,
    stop_after_batches: int | None = None,
) -> IngestRun:
    """One ingest session over ``messages`` (a streaming frame of topic records).

    The session drains what is available and ends. With ``stop_after_batches`` it
    is stopped after that many committed batches, wherever the next batch stands.
    """
    run = start_ingest(
        messages,
        tables.table_path,
        tables.rejects_path,
        tables.checkpoint,
        consumed_at,
    )
    if stop_after_batches is None:
        run.await_termination()
    else:
        run_batches(run, stop_after_batches)
    return run


def resume_ingest(
    spark: SparkSession,
    topic_path: str,
    tables: StreamTables,
    consumed_at: dt.datetime | str | None = None,
    first_session_batches: int = 1,
    files_per_trigger: int = 1,
) -> DataFrame:
    """Ingest a file-backed topic in two sessions on one checkpoint and return the stream table.

    The first session takes ``files_per_trigger`` files a batch and is stopped after
    ``first_session_batches`` of them; the second resumes from the committed progress and
    drains the rest at once. A topic without files gives an empty table.
    """
    first = read_message_stream(spark, "parquet", topic_path, max_per_trigger=files_per_trigger)
    ingest_topic(spark, first, tables, consumed_at, stop_after_batches=first_session_batches)
    second = read_message_stream(spark, "parquet", topic_path)
    ingest_topic(spark, second, tables, consumed_at)
    return read_stream_table(spark, tables.table_path)
