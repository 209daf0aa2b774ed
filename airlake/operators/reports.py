"""Dashboard tiles and analysis questions over the city-day fact and station dimension.

Reports read the fact, which is one row per city, day and parameter, so each
is a small aggregation after a parameter/date filter that prunes the fact's
partitions.  Top-k reports use a bounded take-ordered step; cities chosen by
one report reach another through a semi-join on a k-row side.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from airlake.functions.numeric import percent, ratio, round_half_up

PM25 = "pm25"


def filter_period(
    fact: DataFrame,
    parameter: str = PM25,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
) -> DataFrame:
    """Fact rows of one parameter (exact match) with measurement_date in [start, end]."""
    out = fact.where(F.col("parameter") == parameter)
    if start is not None:
        out = out.where(F.col("measurement_date") >= F.lit(start).cast("date"))
    if end is not None:
        out = out.where(F.col("measurement_date") <= F.lit(end).cast("date"))
    return out


def kpi_scorecards(fact: DataFrame, dim: DataFrame, parameter: str = PM25) -> DataFrame:
    """Stations in the dimension, distinct cities with data, and the exceedance rate (%)."""
    rows = filter_period(fact, parameter)
    cities = rows.agg(
        F.count_distinct("city").alias("city_count"),
        percent(F.count_if(F.col("exceeds_who_guideline")), F.count(F.lit(1)), 2).alias("exceedance_rate_pct"),
    )
    stations = dim.agg(F.count(F.lit(1)).alias("station_count"))
    return _one_row(stations, cities)


def approx_kpi_scorecards(
    fact: DataFrame, dim: DataFrame, parameter: str = PM25, rsd: float = 0.01
) -> DataFrame:
    """kpi_scorecards with a HyperLogLog++ count of cities (relative error ~rsd); the rest stays exact.

    Counting cities this way needs no distinct shuffle, which matters when the
    fact history is very large.
    """
    rows = filter_period(fact, parameter)
    cities = rows.agg(
        F.approx_count_distinct("city", rsd).cast("bigint").alias("city_count"),
        percent(F.count_if(F.col("exceeds_who_guideline")), F.count(F.lit(1)), 2).alias("exceedance_rate_pct"),
    )
    stations = dim.agg(F.count(F.lit(1)).alias("station_count"))
    return _one_row(stations, cities)


def _one_row(stations: DataFrame, cities: DataFrame) -> DataFrame:
    # Stack the two single-row aggregates and fold them into one row (no join).
    stacked = stations.unionByName(cities, allowMissingColumns=True)
    return stacked.agg(
        F.max("station_count").alias("station_count"),
        F.max("city_count").alias("city_count"),
        F.max("exceedance_rate_pct").alias("exceedance_rate_pct"),
    )


def pollution_hotspots(fact: DataFrame, parameter: str = PM25) -> DataFrame:
    """Per city: mean position, mean daily value (2 decimals) and days observed."""
    return (
        filter_period(fact, parameter)
        .groupBy("city")
        .agg(
            F.avg("city_latitude").alias("latitude"),
            F.avg("city_longitude").alias("longitude"),
            round_half_up(F.avg("city_avg_value"), 2).alias("mean_pm25"),
            F.count(F.lit(1)).alias("days_observed"),
        )
    )


def ranked_cities(fact: DataFrame, k: int = 10, parameter: str = PM25) -> DataFrame:
    """The k cities with the highest period mean (ties by city): rank from 1, unrounded mean, days observed."""
    # The daily values have two decimals; summed as such, equal means are equal in any order.
    mean = F.sum(F.col("city_avg_value").cast("decimal(20,2)")).cast("double") / F.count("city_avg_value")
    per_city = (
        filter_period(fact, parameter)
        .groupBy("city")
        .agg(mean.alias("mean_raw"), F.count(F.lit(1)).alias("days_observed"))
    )
    top = per_city.orderBy(F.desc("mean_raw"), F.asc("city")).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("mean_raw"), F.asc("city"))).cast("int")
    )
    return ranked.select("rank", "city", "mean_raw", "days_observed")


def worst_cities(fact: DataFrame, k: int = 10, parameter: str = PM25) -> DataFrame:
    """The k cities with the highest period mean (ties by city), ranked from 1."""
    mean = round_half_up(F.col("mean_raw"), 2).alias("mean_pm25")
    return ranked_cities(fact, k, parameter).select("rank", "city", mean, "days_observed")


def top_city_trends(fact: DataFrame, k: int = 10, parameter: str = PM25) -> DataFrame:
    """Daily series (value, category, flag) of the k worst cities."""
    top = F.broadcast(worst_cities(fact, k, parameter).select("city"))
    return (
        filter_period(fact, parameter)
        .join(top, "city", "left_semi")
        .select("city", "measurement_date", "city_avg_value", "aqi_category", "exceeds_who_guideline")
    )


def coverage_summary(fact: DataFrame, parameter: str = PM25) -> DataFrame:
    """First and last date, distinct cities and city-day rows."""
    return filter_period(fact, parameter).agg(
        F.min("measurement_date").alias("first_date"),
        F.max("measurement_date").alias("last_date"),
        F.count_distinct("city").alias("city_count"),
        F.count(F.lit(1)).alias("city_days"),
    )


def exceedance_share(fact: DataFrame, parameter: str = PM25) -> DataFrame:
    """City-days, those above the guideline, and their share in percent (2 decimals)."""
    return (
        filter_period(fact, parameter)
        .agg(
            F.count(F.lit(1)).alias("city_days"),
            F.count_if(F.col("exceeds_who_guideline")).alias("exceeding_days"),
        )
        .withColumn("share_pct", percent(F.col("exceeding_days"), F.col("city_days"), 2))
    )


def tier_distribution(dim: DataFrame) -> DataFrame:
    """Stations per reliability tier present."""
    return dim.groupBy("reliability_tier").agg(F.count(F.lit(1)).alias("station_count"))


def busiest_cities(fact: DataFrame, parameter: str = PM25) -> list[str]:
    """The two cities with the most rows (ties by city); fewer if there are not two."""
    rows = filter_period(fact, parameter).groupBy("city").agg(F.count(F.lit(1)).alias("n"))
    return [r["city"] for r in rows.orderBy(F.desc("n"), F.asc("city")).limit(2).collect()]


def compare_cities(fact: DataFrame, first: str | None, second: str | None, parameter: str = PM25) -> DataFrame:
    """Daily values of two cities side by side; a day that one of them misses gives it NULL."""
    values = [F.max(F.when(F.col("city") == name, F.col("city_avg_value"))) for name in (first, second)]
    rows = filter_period(fact, parameter).where(F.col("city").isin([c for c in (first, second) if c is not None]))
    return rows.groupBy("measurement_date").agg(values[0].alias("first_value"), values[1].alias("second_value")).select(
        "measurement_date",
        F.lit(first).cast("string").alias("first_city"),
        "first_value",
        F.lit(second).cast("string").alias("second_city"),
        "second_value",
    )


def _tile(rows: DataFrame, tile: str, measures: dict[str, Column]) -> DataFrame:
    """One row per measure of each row; rows may name a city and a date."""
    named = [F.struct(F.lit(name).alias("measure"), value.cast("double").alias("value")) for name, value in measures.items()]
    given = [
        (F.col(c) if c in rows.columns else F.lit(None)).cast(kind).alias(c)
        for c, kind in (("city", "string"), ("measurement_date", "date"))
    ]
    return rows.select(*given, F.inline(F.array(*named))).select(
        F.lit(tile).alias("tile"), "measure", "city", "measurement_date", "value"
    )


def dashboard(
    fact: DataFrame,
    dim: DataFrame,
    cities: tuple[str | None, str | None],
    parameter: str = PM25,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    k: int = 10,
) -> DataFrame:
    """Every figure of every tile for one parameter and date range, unrounded, one row each.

    Tiles: ``kpi`` (stations, cities, exceedance rate), ``map`` (position and mean per city), ``worst`` (mean and
    rank of the k worst cities), ``trend`` (their daily values) and ``compare`` (daily values of the two
    ``cities``; on a date that only one has, the other's is NULL). The station count covers all dates.
    """
    rows = filter_period(fact, parameter, start, end)
    exceeding = ratio(F.count_if("exceeds_who_guideline"), F.count(F.lit(1))) * 100
    worst = ranked_cities(rows, k, parameter)
    pair = compare_cities(rows, *cities, parameter)
    daily = {"mean": F.col("city_avg_value")}
    tiles = [
        _tile(dim.agg(F.count(F.lit(1)).alias("n")), "kpi", {"stations": F.col("n")}),
        _tile(
            rows.agg(F.count_distinct("city").alias("n"), exceeding.alias("rate")),
            "kpi",
            {"cities": F.col("n"), "exceedance_rate_pct": F.col("rate")},
        ),
        _tile(
            rows.groupBy("city").agg(F.avg("city_latitude").alias("y"), F.avg("city_longitude").alias("x"), F.avg("city_avg_value").alias("v")),
            "map",
            {"latitude": F.col("y"), "longitude": F.col("x"), "mean": F.col("v")},
        ),
        _tile(worst, "worst", {"mean": F.col("mean_raw"), "rank": F.col("rank")}),
        _tile(rows.join(F.broadcast(worst.select("city")), "city", "left_semi"), "trend", daily),
    ]
    # The same city named twice has one series.
    for side in ("first", "second")[: 1 if cities[0] == cities[1] else 2]:
        series = pair.select(F.col(f"{side}_city").alias("city"), "measurement_date", F.col(f"{side}_value").alias("city_avg_value"))
        tiles.append(_tile(series.where("city is not null"), "compare", daily))
    return reduce(DataFrame.unionByName, tiles)


def category_breakdown(fact: DataFrame, parameter: str = PM25) -> DataFrame:
    """City-days per city and health category."""
    return filter_period(fact, parameter).groupBy("city", "aqi_category").agg(F.count(F.lit(1)).alias("city_days"))


def pollution_episodes(fact: DataFrame) -> DataFrame:
    """Runs of consecutive dates on which a city was above the guideline for a parameter.

    A date without a row ends a run, as an unflagged one does. Counting off a city's flagged dates
    in order, date minus count stays the same within a run and differs between runs. The window
    holds one row per date of a city and parameter, so it stays small at any number of readings.
    """
    flagged = fact.where("exceeds_who_guideline")
    count = F.row_number().over(Window.partitionBy("city", "parameter").orderBy("measurement_date"))
    # The least of negated values is the peak, and of its dates the first.
    peak = F.min(F.struct((-F.col("city_avg_value")).alias("negated"), F.col("measurement_date").alias("date")))
    runs = flagged.withColumn("_run", F.date_sub("measurement_date", count)).groupBy("city", "parameter", "_run")
    return runs.agg(
        F.min("measurement_date").alias("first_date"),
        F.max("measurement_date").alias("last_date"),
        F.count(F.lit(1)).alias("days"),
        F.avg("city_avg_value").alias("mean_value"),
        F.max("city_avg_value").alias("peak_value"),
        peak["date"].alias("peak_date"),
    ).drop("_run")


def hourly_city_profile(staging: DataFrame, stations: DataFrame, parameter: str = PM25) -> DataFrame:
    """Diurnal profile: per city and UTC hour of day, the pooled mean of a parameter's readings.

    Readings are first summed per station and hour (a combinable aggregate),
    so the station join and the city rollup run on station-hours, not readings.
    Cities are the stations' localities; readings of unknown stations or
    stations without a locality are left out.
    """
    per_station = (
        staging.where(F.col("parameter") == parameter)
        .groupBy("location_id", "measurement_hour")
        .agg(F.sum("value_normalized").alias("value_sum"), F.count(F.lit(1)).alias("readings"))
    )
    cities = stations.select("location_id", F.col("locality").alias("city")).where(F.col("city").isNotNull()).distinct()
    return (
        per_station.join(cities, "location_id")
        .groupBy("city", "measurement_hour")
        .agg(
            round_half_up(F.sum("value_sum") / F.sum("readings"), 2).alias("mean_value"),
            F.sum("readings").cast("bigint").alias("readings"),
            F.count_distinct("location_id").alias("station_count"),
        )
    )
