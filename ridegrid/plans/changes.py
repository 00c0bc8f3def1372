"""When a location's daily demand changed its level for good: the cheapest division into steady segments."""

from __future__ import annotations

import datetime as dt
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegrid.plans.demand import trips_in_years
from ridegrid.settings import FIRST_YEAR, LAST_YEAR


def daily_series(trips: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """``pulocationid, day, pickups``: non-empty days since the first of January, per known location."""
    day = F.datediff(F.to_date("pickup_datetime"), F.lit(f"{first_year}-01-01").cast("date")).alias("day")
    return trips_in_years(trips, first_year, last_year).where("pulocationid is not null").groupBy("pulocationid", day).agg(F.count("*").alias("pickups"))


def n_days(first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> int:
    return (dt.date(last_year + 1, 1, 1) - dt.date(first_year, 1, 1)).days


def dense(days: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """The whole series of ``n`` days, empty days being 0."""
    series = np.zeros(n)
    series[days] = values
    return series


def steady_segments(series: np.ndarray, least_days: int = 28, strictness: float = 3.0) -> list[int]:
    """First day of each segment of the cheapest division.

    A division costs the squared differences from its segments' means, and for each segment
    ``strictness`` times the noise variance times the logarithm of the series' length. The noise is
    estimated from day-to-day changes, which a lasting change hardly affects. The cheapest division up
    to a day extends the cheapest one up to some earlier day, so all of them are found in one pass.
    """
    n = len(series)
    noise = np.mean(np.diff(series) ** 2) / 2 if n > 1 else 0.0
    if noise == 0 or n < 2 * least_days:
        return [0]
    # Around their mean, sums of squares keep their precision.
    centred = series - np.round(series.mean())
    sums, squares = np.concatenate(([0.0], np.cumsum(centred))), np.concatenate(([0.0], np.cumsum(centred**2)))
    penalty = strictness * noise * log(n)
    best, last_start = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=np.int64)
    best[0] = 0.0
    for end in range(least_days, n + 1):
        starts = np.arange(end - least_days + 1)
        spread = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        costs = best[starts] + spread + penalty
        last_start[end] = costs.argmin()
        best[end] = costs[last_start[end]]
    firsts, end = [], n
    while end:
        end = int(last_start[end])
        firsts.append(end)
    return firsts[::-1]


def demand_change_points(trips: DataFrame, least_days: int = 28, strictness: float = 3.0, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """Per location, the segments of its daily pickups between lasting changes, and how far the mean moved.

    A location's series has one number for each calendar day, however many trips there are.
    """
    n, start = n_days(first_year, last_year), np.datetime64(f"{first_year}-01-01")

    def segments(days: pd.DataFrame) -> pd.DataFrame:
        series = dense(days["day"].to_numpy(), days["pickups"].to_numpy(), n)
        firsts = np.array(steady_segments(series, least_days, strictness))
        ends = np.append(firsts[1:], n)
        means = np.add.reduceat(series, firsts) / (ends - firsts)
        return pd.DataFrame(
            {
                "pulocationid": days["pulocationid"].iloc[0],
                "start_date": (start + firsts).astype(object),
                "end_date": (start + ends - 1).astype(object),
                "mean_daily": means,
                "change": [None, *np.diff(means)],
            }
        )

    schema = "pulocationid bigint, start_date date, end_date date, mean_daily double, change double"
    return daily_series(trips, first_year, last_year).groupBy("pulocationid").applyInPandas(segments, schema)
