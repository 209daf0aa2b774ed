"""Compare streamed readings with the archive that arrives for the same days later."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

READING = ("location_id", "sensors_id", "instant")


def reconcile_stream_archive(stream: DataFrame, archive: DataFrame) -> DataFrame:
    """Per station and UTC day: readings of each side, on both, on one only, and with another value.

    ``stream`` holds stream table rows, each reading once; ``archive`` raw readings. A reading is a station,
    sensor and instant; rows that lack one of them are left out. Archive lines may repeat, also with
    other values: a stream value differs if it equals none of them. NULL equals NULL and NaN
    equals NaN.

    Both sides are stacked and grouped by reading and value, then by reading, then by day. Grouping
    treats NULL and NaN as values, so no outer join is needed, and repeats fold before they are
    shuffled.
    """
    sides = [
        side.select("location_id", "sensors_id", F.col(time).alias("instant"), "value", F.lit(is_stream).alias("streamed"))
        for side, time, is_stream in ((stream, "datetime_utc", True), (archive, "datetime", False))
    ]
    both = sides[0].unionByName(sides[1]).dropna(subset=READING)
    has = [F.bool_or("streamed").alias("in_stream"), F.bool_or(~F.col("streamed")).alias("in_archive")]
    values = both.groupBy(*READING, "value").agg(*has)
    readings = values.groupBy(*READING).agg(
        F.bool_or("in_stream").alias("in_stream"),
        F.bool_or("in_archive").alias("in_archive"),
        F.bool_or(F.col("in_stream") & F.col("in_archive")).alias("same_value"),
    )
    on_both = F.col("in_stream") & F.col("in_archive")
    return readings.groupBy("location_id", F.to_date("instant").alias("reading_date")).agg(
        F.count_if("in_stream").alias("stream_readings"),
        F.count_if("in_archive").alias("archive_readings"),
        F.count_if(on_both).alias("matched"),
        F.count_if(on_both & ~F.col("same_value")).alias("value_differs"),
        F.count_if(~F.col("in_archive")).alias("stream_only"),
        F.count_if(~F.col("in_stream")).alias("archive_only"),
    )
