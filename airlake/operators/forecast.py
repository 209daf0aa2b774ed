"""City means of the next day, forecast from the days before."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from airlake.functions import rules

# Days before the forecast date whose mean is a city's usual level.
LEVEL_DAYS = 28


def forecast_cities(fact: DataFrame, start: dt.date, end: dt.date, parameter: str = "pm25") -> DataFrame:
    """A forecast of each city's mean for every date from ``start`` to ``end`` that it has an earlier row for.

    The forecast is the city's usual level plus a share of how far its last value lies from that level.
    The share is what fits best (least squares) over all cities and all dates before the one forecast,
    held between 0 and 1; with nothing to learn from, it is 1, so that the last value is the forecast.
    Rows of the forecast date itself or later ones are never used.
    """
    rows = fact.where(F.col("parameter") == parameter).select("city", "measurement_date", F.col("city_avg_value").alias("actual_value"))
    dates = F.sequence(F.greatest(F.lit(start), F.date_add("first", 1)), F.lit(end))
    wanted = rows.groupBy("city").agg(F.min("measurement_date").alias("first")).where(F.col("first") < F.lit(end))
    wanted = wanted.select("city", F.explode(dates).alias("measurement_date"), F.lit(True).alias("wanted"))
    days = rows.join(wanted, ["city", "measurement_date"], "full").withColumn("day", F.unix_date("measurement_date"))

    # One row per date of a city: small windows at any number of readings.
    by_city = Window.partitionBy("city").orderBy("day")
    last = F.last("actual_value", ignorenulls=True).over(by_city.rangeBetween(Window.unboundedPreceding, -1))
    level = F.avg("actual_value").over(by_city.rangeBetween(-LEVEL_DAYS, -1))
    known = days.select("*", last.alias("last_value"), level.alias("level")).where("last_value is not null")
    known = known.withColumn("level", F.coalesce("level", "last_value")).withColumn("apart", F.col("last_value") - F.col("level"))

    # One row per date, all cities folded; each date is forecast from the sums of those before it.
    sums = known.groupBy("measurement_date").agg(
        F.sum(F.col("apart") * (F.col("actual_value") - F.col("level"))).alias("together"),
        F.sum(F.when(F.col("actual_value").isNotNull(), F.col("apart") * F.col("apart"))).alias("alone"),
    )
    before = Window.orderBy("measurement_date").rowsBetween(Window.unboundedPreceding, -1)
    share = F.try_divide(F.sum("together").over(before), F.sum("alone").over(before))
    shares = sums.select("measurement_date", F.least(F.greatest(F.coalesce(share, F.lit(1.0)), F.lit(0.0)), F.lit(1.0)).alias("share"))

    forecast = F.col("level") + F.col("share") * F.col("apart")
    return known.where("wanted").join(shares, "measurement_date").withColumn("forecast_value", forecast).select(
        "city",
        F.col("measurement_date").alias("target_date"),
        "forecast_value",
        (F.col("forecast_value") > rules.GUIDELINE_LIMITS[parameter]).alias("warning"),
        "last_value",
        "actual_value",
    )
