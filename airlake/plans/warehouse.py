"""A warehouse: one catalog database whose managed tables live under a shared folder.

Tables are written through the session catalog, so partition replacement and
partition drops are catalog operations (Spark removes the data of a dropped
partition of a managed table).  Each ``Warehouse.create`` gets a fresh
database and folder, so concurrent or repeated jobs never share state.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airlake.session import shared_folder

OVERWRITE_MODE_KEY = "spark.sql.sources.partitionOverwriteMode"


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


@contextlib.contextmanager
def _overwrite_mode(spark: SparkSession, mode: str) -> Iterator[None]:
    # insertInto honours the overwrite mode of the frame's session, not a writer option.
    previous = spark.conf.get(OVERWRITE_MODE_KEY, "static")
    spark.conf.set(OVERWRITE_MODE_KEY, mode)
    try:
        yield
    finally:
        spark.conf.set(OVERWRITE_MODE_KEY, previous)


@dataclass(frozen=True)
class Warehouse:
    spark: SparkSession
    database: str
    root: str

    @classmethod
    def create(cls, spark: SparkSession, prefix: str = "airlake") -> Warehouse:
        """A new, empty warehouse under the session's shared folder."""
        run = uuid.uuid4().hex[:12]
        root = f"{shared_folder(spark)}/{prefix}-{run}"
        database = f"{prefix}_{run}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{root}'")
        return cls(spark, database, root)

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def create_table(self, table: str, schema: StructType, partition_by: Sequence[str] = ()) -> None:
        """Create an empty managed Parquet table if it does not exist."""
        parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({_ddl(schema)}) USING parquet{parts}")

    def overwrite(
        self,
        table: str,
        df: DataFrame,
        schema: StructType,
        partition_by: Sequence[str] = (),
        sort_within: Sequence[str] = (),
    ) -> DataFrame:
        """Replace the whole table with ``df`` cast to ``schema``; returns the table."""
        out = df.to(schema)
        if sort_within:
            out = out.sortWithinPartitions(*sort_within)
        writer = out.write.mode("overwrite").format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(self.name(table))
        return self.table(table)

    def insert(self, table: str, df: DataFrame, mode: str = "append") -> None:
        """Write ``df`` into an existing table, matching columns by name.

        mode: 'append'; 'replace_partitions' replaces only the partitions ``df``
        holds (others stay); 'replace_all' replaces the whole table.
        """
        target = self.table(table)
        out = df.select(*[F.col(c).cast(target.schema[c].dataType) for c in target.columns])
        if mode == "replace_partitions":
            with _overwrite_mode(df.sparkSession, "dynamic"):
                out.write.insertInto(self.name(table), overwrite=True)
        elif mode == "replace_all":
            with _overwrite_mode(df.sparkSession, "static"):
                out.write.insertInto(self.name(table), overwrite=True)
        elif mode == "append":
            out.write.insertInto(self.name(table), overwrite=False)
        else:
            raise ValueError(f"unknown insert mode {mode!r}")
        if df.sparkSession is not self.spark:
            # A stream's batches come with a session of their own; this one still lists the old files.
            self.spark.catalog.refreshTable(self.name(table))

    def append(self, table: str, df: DataFrame) -> int:
        """Add the rows of ``df`` to an existing table, text turned into its column types; returns how many.

        The rows are counted while they are written. Without any, the table stays as it is and 0 is returned.
        """
        if df.isEmpty():
            return 0
        written = Observation()
        self.insert(table, df.observe(written, F.count(F.lit(1)).alias("rows")))
        return int(written.get["rows"])

    def drop_partitions(self, table: str, column: str, values: Iterable[dt.date]) -> None:
        """Drop date partitions; Spark removes their data."""
        specs = [f"PARTITION (`{column}` = DATE'{v.isoformat()}')" for v in values]
        if specs:
            self.spark.sql(f"ALTER TABLE {self.name(table)} DROP IF EXISTS {', '.join(specs)}")
