"""The stream ingest writes what the batch decode gives, and a restart neither loses nor repeats."""

from __future__ import annotations

import os
import math
from collections import Counter

from airlake import schemas
from airlake.sources.landing import Landing
from airlake.streaming import ingest, messages
from tests.conftest import data_root

CONSUMED = "2025-12-01 00:00:00"


def rows(df):
    # NaN never equals itself; compare it as text.
    return Counter(
        tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r)
        for r in df.select(*schemas.STREAM_COLUMNS).collect()
    )


def tables(folder: str) -> ingest.StreamTables:
    return ingest.StreamTables(f"{folder}/stream", f"{folder}/rejects", f"{folder}/checkpoint")


def test_stream_ingest_equals_batch_decode(spark, scratch_dir):
    land = Landing(spark, os.path.join(data_root(), "sf0.001"))
    t = tables(scratch_dir)
    ingest.ingest_topic(spark, land.sensor_messages_stream(), t, CONSUMED)
    written = ingest.read_stream_table(spark, t.table_path)
    assert rows(written) == rows(messages.stream_readings(land.sensor_messages(), CONSUMED))
    rejects = spark.read.parquet(t.rejects_path)
    assert rejects.count() == messages.message_rejects(land.sensor_messages()).count()
    # Late readings land in the partition of their own event day.
    parts = spark.read.parquet(t.table_path).where("event_date IS NOT NULL")
    assert parts.where("to_date(datetime_utc) <> event_date").count() == 0


def test_restart_from_checkpoint_loses_and_repeats_nothing(spark, scratch_dir):
    land = Landing(spark, os.path.join(data_root(), "sf0.001"))
    topic = f"{scratch_dir}/topic"
    # A file-backed topic in small segments so the first session can stop between batches.
    (
        land.sensor_messages()
        .repartition("partition")
        .sortWithinPartitions("offset")
        .write.option("maxRecordsPerFile", 100)
        .partitionBy("partition")
        .parquet(topic)
    )
    t = tables(scratch_dir)
    first = ingest.read_message_stream(spark, "parquet", topic, max_per_trigger=1)
    ingest.ingest_topic(spark, first, t, CONSUMED, stop_after_batches=1)
    after_first = ingest.rows_written(spark, t.table_path)
    resumed = ingest.resume_ingest(spark, topic, t, CONSUMED, first_session_batches=1)
    expected = rows(messages.stream_readings(land.sensor_messages(), CONSUMED))
    assert 0 < after_first < sum(expected.values())
    assert rows(resumed) == expected


def test_streaming_dedupe_drops_republished_readings(spark, scratch_dir):
    land = Landing(spark, os.path.join(data_root(), "sf0.001"))
    stream = messages.stream_readings(land.sensor_messages_stream(), CONSUMED)
    query = (
        messages.dedupe_stream(stream, "1 hour")
        .writeStream.format("parquet")
        .option("path", f"{scratch_dir}/dedup")
        .option("checkpointLocation", f"{scratch_dir}/dedup_ck")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    out = spark.read.parquet(f"{scratch_dir}/dedup")
    keys = out.groupBy("location_id", "sensors_id", "datetime_utc").count()
    assert keys.where("count > 1 AND location_id IS NOT NULL AND datetime_utc IS NOT NULL").count() == 0
    assert out.count() < messages.stream_readings(land.sensor_messages(), CONSUMED).count()
