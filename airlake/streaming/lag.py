"""How long after its reading time each stream reading was produced, by station."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from airlake.functions.numeric import ratio

# Microseconds in a day, a second and a microsecond: the steps in which a median is narrowed down.
# Each step leaves at most a few million buckets a station: the days of all times, or parts of one bucket.
STEPS = (86_400_000_000, 1_000_000, 1)


def lag_counts(stream: DataFrame) -> DataFrame:
    """``location_id``, ``lag`` in microseconds (NULL if a time is missing) and ``messages`` with that lag."""
    lag = F.unix_micros("produced_at") - F.unix_micros("datetime_utc")
    return stream.groupBy("location_id", lag.alias("lag")).agg(F.count(F.lit(1)).alias("messages"))


def _medians(counts: DataFrame) -> DataFrame:
    """Exact median lag per station, without ever sorting all lags of one.

    Both middle ranks of a station are looked up in a histogram by day, then within that day's by
    second, then by microsecond. Every step adds up counts before the shuffle.
    """
    timed = counts.where(F.col("lag").isNotNull())
    totals = timed.groupBy("location_id").agg(F.sum("messages").alias("n"))
    middles = F.array_distinct(F.array(F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1))
    # Station, the rank looked for in its bucket, and that bucket. "half" tells the two ranks apart.
    found = totals.select(F.col("location_id").alias("station"), F.posexplode(middles).alias("half", "rank"), F.lit(0).alias("bucket"))
    parent = F.lit(0)
    for step in STEPS:
        same = timed["location_id"].eqNullSafe(found["station"]) & (parent == found["bucket"])
        part = F.col("lag") - F.pmod("lag", F.lit(step))
        within = timed.join(found, same).groupBy("station", "half", "rank", part.alias("part")).agg(F.sum("messages").alias("n"))
        up_to = F.sum("n").over(Window.partitionBy("station", "half").orderBy("part"))
        within = within.withColumn("up_to", up_to).where((F.col("up_to") >= F.col("rank")) & (F.col("up_to") - F.col("n") < F.col("rank")))
        found = within.select("station", "half", (F.col("rank") - F.col("up_to") + F.col("n")).alias("rank"), F.col("part").alias("bucket"))
        parent = part
    return found.groupBy("station").agg(F.avg("bucket").alias("median"))


def stream_lag(counts: DataFrame) -> DataFrame:
    """Messages per station, and the least, mean, median and greatest lag of those with both times.

    ``counts`` is what ``lag_counts`` gives, best stored, as it is read several times. Lags are in
    seconds, negative where a message was produced before its reading time. Messages without a
    station form one row; a station without usable times has NULL lags.
    """
    seconds = lambda micros: micros.cast("double") / 1e6
    total = F.sum(F.col("lag").cast("decimal(20,0)") * F.col("messages"))
    timed = F.sum(F.when(F.col("lag").isNotNull(), F.col("messages")).otherwise(0))
    stations = counts.groupBy("location_id").agg(
        F.sum("messages").alias("messages"),
        timed.alias("timed_messages"),
        seconds(F.min("lag")).alias("min_lag_seconds"),
        (ratio(total, timed) / 1e6).alias("mean_lag_seconds"),
        seconds(F.max("lag")).alias("max_lag_seconds"),
    )
    medians = _medians(counts)
    return stations.join(medians, stations["location_id"].eqNullSafe(medians["station"]), "left").select(
        "location_id",
        "messages",
        "timed_messages",
        "min_lag_seconds",
        "mean_lag_seconds",
        seconds(F.col("median")).alias("median_lag_seconds"),
        "max_lag_seconds",
    )
