"""Next-day forecasts of locations, boroughs and the city that add up."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridegrid.operators.setops import union_all
from ridegrid.operators.sizing import broadcast_if_small
from ridegrid.plans.changes import daily_series, dense, n_days
from ridegrid.settings import FIRST_YEAR, LAST_YEAR

LEVELS = ("location", "borough", "city")
# Larger series are steadier, so their forecasts follow the last days more closely.
SMOOTHING = {"location": 0.1, "borough": 0.2, "city": 0.4}


def _smoothed(smoothing: Mapping[str, float], n: int):
    """Per series: the exponentially smoothed level of the day before, and the day's own number."""

    def run(days: pd.DataFrame) -> pd.DataFrame:
        first = days.iloc[0]
        series = dense(days["day"].to_numpy(), days["pickups"].to_numpy(), n)
        a, level = smoothing[first["level"]], series[0]
        levels = np.empty(n - 1)
        for i, x in enumerate(series[1:]):
            levels[i] = level
            level = a * x + (1 - a) * level
        return pd.DataFrame(
            {"level": first["level"], "borough": first["borough"], "pulocationid": pd.array([first["pulocationid"]] * (n - 1), "Int64"), "day": np.arange(1, n), "base": levels, "actual": series[1:].astype(np.int64)}
        )

    return run


def reconciled_demand_forecast(
    trips: DataFrame, zone_lookup: DataFrame, smoothing: Mapping[str, float] = SMOOTHING, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    """Forecasts of daily pickups for each location, borough and the city, changed as little as needed to add up.

    ``base`` is each series' own smoothed forecast. ``forecast`` has the least sum of squared changes
    from it, each divided by the number of locations in the series. In a tree of three levels that has
    a closed form: a borough settles half way between its own forecast and the sum of its locations', the city at
    a third of its own and two thirds of the sum of boroughs, and each difference is shared out by the number of locations.
    """
    lookup = broadcast_if_small(zone_lookup.select(F.col("locationid").alias("pulocationid"), "borough"))
    days = daily_series(trips, first_year, last_year).join(lookup, "pulocationid", "left")
    none = F.lit(None)
    series = union_all(
        days.select(F.lit("location").alias("level"), "borough", "pulocationid", "day", "pickups"),
        days.groupBy("borough", "day").agg(F.sum("pickups").alias("pickups")).select(F.lit("borough").alias("level"), "borough", none.cast("bigint").alias("pulocationid"), "day", "pickups"),
        days.groupBy("day").agg(F.sum("pickups").alias("pickups")).select(F.lit("city").alias("level"), none.cast("string").alias("borough"), none.cast("bigint").alias("pulocationid"), "day", "pickups"),
    )
    schema = "level string, borough string, pulocationid bigint, day int, base double, actual bigint"
    base = series.groupBy("level", "borough", "pulocationid").applyInPandas(_smoothed(smoothing, n_days(first_year, last_year)), schema)

    # One row per series and day: windows over a day hold as many rows as there are locations.
    is_location, is_borough = F.col("level") == "location", F.col("level") == "borough"
    own, whole = Window.partitionBy("day", "borough"), Window.partitionBy("day")

    def total(condition, value, window):
        return F.coalesce(F.sum(F.when(condition, value)).over(window), F.lit(0.0))

    rows = base.select(
        "*",
        total(is_location, F.col("base"), own).alias("_locations"),
        total(is_borough, F.col("base"), own).alias("_borough"),
        total(is_location, F.lit(1.0), own).alias("_n"),
        total(is_location, F.lit(1.0), whole).alias("_n_all"),
        total(F.col("level") == "city", F.col("base"), whole).alias("_city"),
        # The boroughs' half-way points add up to half of what both lower levels forecast.
        (total(F.col("level") != "city", F.col("base"), whole) / 2).alias("_boroughs"),
    )
    city = (2 * F.col("_boroughs") + F.col("_city")) / 3
    borough = (F.col("_locations") + F.col("_borough")) / 2 + (city - F.col("_boroughs")) * F.col("_n") / F.col("_n_all")
    location = F.col("base") + (borough - F.col("_locations")) / F.col("_n")
    forecast = F.when(is_location, location).when(is_borough, borough).otherwise(city)
    date = F.date_add(F.lit(f"{first_year}-01-01").cast("date"), F.col("day"))
    return rows.select("level", "borough", "pulocationid", date.alias("pickup_date"), "base", forecast.alias("forecast"), "actual")


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Mean absolute error of the separate and of the reconciled forecasts, per level."""
    return forecasts.groupBy("level").agg(
        F.avg(F.abs(F.col("base") - F.col("actual"))).alias("base_error"), F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("forecast_error")
    )
