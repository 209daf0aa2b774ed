"""Publish keyed messages to the readings topic.

With Kafka the key decides the partition, so equal keys share one, and
``acks=all`` waits for every in-sync replica.  Without a broker the topic is
a folder of Parquet files with the same key/value columns, partitioned by a
hash of the key.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

DEFAULT_TOPIC = "sensor-readings"
DEFAULT_PARTITIONS = 3


def as_records(messages: DataFrame, topic: str = DEFAULT_TOPIC, partitions: int = DEFAULT_PARTITIONS) -> DataFrame:
    """key and value as UTF-8 bytes, plus topic and a key-hash partition; other columns kept."""
    return messages.withColumns(
        {
            "key": F.encode(F.col("key"), "UTF-8"),
            "value": F.encode(F.col("value"), "UTF-8"),
            "topic": F.lit(topic),
            "partition": F.pmod(F.hash(F.col("key")), F.lit(partitions)).cast("int"),
        }
    )


def publish_messages(
    messages: DataFrame,
    fmt: str = "kafka",
    topic: str = DEFAULT_TOPIC,
    path: str | None = None,
    options: Mapping[str, str] | None = None,
    checkpoint: str | None = None,
    partitions: int = DEFAULT_PARTITIONS,
) -> StreamingQuery | None:
    """Write key/value messages; returns the streaming query when ``messages`` is a stream.

    fmt='kafka' needs ``options['kafka.bootstrap.servers']``; any file format
    needs ``path``.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        out = messages.select(
            F.encode(F.col("key"), "UTF-8").alias("key"), F.encode(F.col("value"), "UTF-8").alias("value")
        )
        opts.setdefault("kafka.acks", "all")
        opts["topic"] = topic
    else:
        if path is None:
            raise ValueError("a file-backed topic needs a path")
        out = as_records(messages, topic, partitions)
        opts["path"] = path
    if messages.isStreaming:
        writer = out.writeStream.format(fmt).options(**opts)
        if fmt != "kafka":
            writer = writer.partitionBy("partition")
        if checkpoint is None:
            raise ValueError("a streaming publish needs a checkpoint location")
        return writer.option("checkpointLocation", checkpoint).start()
    writer = out.write.format(fmt).options(**opts)
    if fmt != "kafka":
        writer = writer.mode("append").partitionBy("partition")
    writer.save()
    return None
