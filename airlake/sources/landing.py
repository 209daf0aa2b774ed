"""Read the landed input tables of a folder with explicit schemas.

A landing folder holds one Parquet table per input: ``station_pages``,
``archive_rows``, ``archive_listing``, ``latest_responses`` and
``sensor_messages``.  Reading with a fixed schema keeps column types stable
whatever the files say, and lets Parquet prune columns and push filters.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from airlake import schemas


@dataclass(frozen=True)
class Landing:
    """The landed inputs under ``root`` (a local, HDFS or object-store folder)."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name))

    def station_pages(self) -> DataFrame:
        return self._read("station_pages", schemas.STATION_PAGES)

    def archive_rows(self) -> DataFrame:
        """Archive data lines, all fields as text (the explicit all-text schema)."""
        return self._read("archive_rows", schemas.ARCHIVE_ROWS)

    def archive_listing(self) -> DataFrame:
        return self._read("archive_listing", schemas.ARCHIVE_LISTING)

    def latest_responses(self) -> DataFrame:
        return self._read("latest_responses", schemas.LATEST_RESPONSES)

    def sensor_messages(self) -> DataFrame:
        return self._read("sensor_messages", schemas.TOPIC_MESSAGES)

    def sensor_messages_stream(self, max_files_per_trigger: int | None = None) -> DataFrame:
        """The topic table as a streaming source, read from its first record on."""
        reader = self.spark.readStream.schema(schemas.TOPIC_MESSAGES)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        # A bracket glob lets the file source watch a single-table path.
        return reader.parquet(self.path("sensor_messages")[:-1] + "[t]")
