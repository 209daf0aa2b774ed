"""Session settings the jobs rely on, and the shared folder they write under."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Settings every job assumes: UTC time parts, ANSI casts, adaptive execution with skew splitting.
# Readings take many times their stored size in memory. Small scan splits and shuffle partitions keep
# the rows that one task sorts in its memory, however large the tables are.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "1000",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs assume to a session (time zone UTC above all)."""
    for key, value in RECOMMENDED_CONF.items():
        if key != "spark.sql.sources.partitionOverwriteMode":
            spark.conf.set(key, value)
    return spark


def build_session(app_name: str = "airlake", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the recommended settings; ``conf`` entries override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def stored(df: DataFrame) -> DataFrame:
    """``df`` worked out and kept in the shared folder, so that what follows neither repeats nor replans it."""
    folder, sc = shared_folder(df.sparkSession), df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return df.checkpoint()


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for tables and checkpoints (``spark.checkpoint.dir``).

    When it is unset in local mode a private folder is made and registered as
    the checkpoint folder; on a cluster an unset value is an error, since a
    machine-local folder would not be visible to executors.
    """
    sc = spark.sparkContext
    value = (
        sc.getConf().get(CHECKPOINT_DIR_KEY, None)
        or spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or sc.getCheckpointDir()
    )
    if value:
        return value.rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="airlake-")
        sc.setCheckpointDir(folder)
        spark.conf.set(CHECKPOINT_DIR_KEY, folder)
        return folder
    raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder every executor can reach")
