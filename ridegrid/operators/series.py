"""Bucket series operators: trailing means and exponential smoothing over sparse buckets.

Series are kept sparse (one row per location and non-empty bucket, ``b`` the bucket number).
Empty buckets count as zero without being materialised: a trailing mean spreads each non-empty
bucket forward into the buckets whose window covers it, and smoothing decays between events in
closed form.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Buckets generated from one array: a week of 10-minute buckets.
_STRETCH = 1008


def every_bucket(df: DataFrame, first: Column, last: Column, name: str) -> DataFrame:
    """``df`` with one row for each bucket from ``first`` to ``last``, numbered in ``name``.

    Long stretches are cut first, so no row ever holds all buckets of a gap of many years.
    """
    stretches = df.withColumns({"_last": last, "_from": F.explode(F.sequence(first, last, F.lit(_STRETCH)))})
    end = F.least(F.col("_from") + (_STRETCH - 1), F.col("_last"))
    return stretches.withColumn(name, F.explode(F.sequence("_from", end))).drop("_from", "_last")


def trailing_mean(series: DataFrame, key: str, value: str, k: int = 6) -> DataFrame:
    """Mean of ``value`` over the ``k`` buckets before each bucket, absent ones counting 0.

    Returns ``key, b, forecast, actual`` for every bucket with at least one row of ``series``
    among the ``k`` before it. Each bucket contributes to the
    next ``k`` buckets and to itself as ``actual``; one aggregation then adds contributions, so
    no join and no ordered window is needed.
    """
    shifts = F.explode(F.sequence(F.lit(0), F.lit(k))).alias("_shift")
    spread = series.select(key, "b", F.col(value).alias("_v"), shifts)
    b = (F.col("b") + F.col("_shift")).alias("b")
    contributions = spread.select(
        key,
        b,
        F.when(F.col("_shift") > 0, F.col("_v")).otherwise(F.lit(0)).alias("_sum"),
        F.when(F.col("_shift") == 0, F.col("_v")).otherwise(F.lit(0)).alias("_actual"),
        (F.col("_shift") > 0).alias("_covered"),
    )
    agg = contributions.groupBy(key, "b").agg(
        F.sum("_sum").alias("_sum"),
        F.sum("_actual").cast("bigint").alias("actual"),
        F.max("_covered").alias("_covered"),
    )
    return agg.where(F.col("_covered")).select(key, "b", (F.col("_sum") / F.lit(float(k))).alias("forecast"), "actual")


def _smooth_events(alpha: float):
    """Per location: smoothed level at each event and the next event, for closed-form decay."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("b")
        b = pdf["b"].to_numpy(dtype=np.int64)
        x = pdf["x"].to_numpy(dtype=np.float64)
        s = np.empty_like(x)
        level = x[0]
        s[0] = level
        keep = 1.0 - alpha
        for i in range(1, len(x)):
            level = alpha * x[i] + keep ** float(b[i] - b[i - 1]) * level
            s[i] = level
        next_b = np.append(b[1:], b[-1] + 1)
        next_x = np.append(x[1:], 0.0).astype(np.int64)
        return pd.DataFrame({"key": pdf["key"].to_numpy(), "b": b, "s": s, "next_b": next_b, "next_x": next_x})

    return run


def ewma_forecast(series: DataFrame, key: str, value: str, alpha: float = 0.3, key_type: str = "bigint") -> DataFrame:
    """One-step exponential-smoothing forecast over each key's whole bucket series.

    ``s(first) = x(first)``, ``s(b) = alpha * x(b) + (1 - alpha) * s(b - 1)``, empty buckets
    being 0. Returns ``key, b, forecast, actual`` for every bucket from the second through one
    after the last, with ``forecast = s(b - 1)``.

    The recurrence is sequential, so the level at each non-empty bucket is computed per key with
    ``applyInPandas``; a key's group holds one row per non-empty bucket, bounded by the span of
    time, not by the number of trips. Between events the level decays as ``(1 - alpha)^n``, so
    the empty buckets are generated afterwards on the JVM side.
    """
    events = series.select(F.col(key).alias("key"), "b", F.col(value).cast("double").alias("x"))
    schema = f"key {key_type}, b bigint, s double, next_b bigint, next_x bigint"
    levels = events.groupBy("key").applyInPandas(_smooth_events(alpha), schema=schema)
    t = F.col("t")
    expanded = every_bucket(levels, F.col("b") + 1, F.col("next_b"), "t")
    return expanded.select(
        F.col("key").alias(key),
        t.alias("b"),
        (F.col("s") * F.pow(F.lit(1.0 - alpha), (t - F.col("b") - 1).cast("double"))).alias("forecast"),
        F.when(t == F.col("next_b"), F.col("next_x")).otherwise(F.lit(0)).cast("bigint").alias("actual"),
    )


def ewma_at(series: DataFrame, targets: DataFrame, key: str, value: str, alpha: float = 0.3) -> DataFrame:
    """``targets`` (``key, b, ...``) with ``ewma``, the forecast of :func:`ewma_forecast` for that bucket.

    Targets outside the range that has a forecast drop out. No empty bucket is generated: each
    target takes the level of the last event before it and lets it decay.
    """
    events = series.select(F.col(key).alias("key"), "b", F.col(value).cast("double").alias("x"))
    schema = "key bigint, b bigint, s double, next_b bigint, next_x bigint"
    levels = events.groupBy("key").applyInPandas(_smooth_events(alpha), schema=schema)
    # The forecast of bucket b uses events up to b - 1, so an event stands just before bucket b + 1.
    known = levels.select(F.col("key").alias(key), (F.col("b") + 1).alias("b"), F.struct("b", "s", "next_b").alias("_event"))
    rows = targets.withColumn("_event", F.lit(None)).unionByName(known, allowMissingColumns=True)
    last = Window.partitionBy(key).orderBy("b", F.col("_event").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_target", F.col("_event").isNull()).withColumn("_event", F.last("_event", ignorenulls=True).over(last))
    decay = F.pow(F.lit(1.0 - alpha), (F.col("b") - F.col("_event.b") - 1).cast("double"))
    rows = rows.where(F.col("_target") & (F.col("b") <= F.col("_event.next_b")))
    return rows.select(*targets.columns, (F.col("_event.s") * decay).alias("ewma"))


def lag_features(series: DataFrame, key: str, value: str, lags: Sequence[int], candidate_lags: Sequence[int]) -> DataFrame:
    """Values of ``value`` at the given bucket lags, for buckets that a candidate lag reaches.

    Returns ``key, b, actual, lag_<n>...`` (0 for empty buckets) for every bucket with a
    non-empty bucket at one of ``candidate_lags`` before it. Built like :func:`trailing_mean`:
    each non-empty bucket spreads forward to the buckets it is a lag of, then one aggregation.
    """
    all_lags = sorted(set(lags) | set(candidate_lags) | {0})
    spread = series.select(key, "b", F.col(value).alias("_v"), F.explode(F.array(*[F.lit(n) for n in all_lags])).alias("_lag"))
    spread = spread.select(key, (F.col("b") + F.col("_lag")).alias("b"), "_v", "_lag")
    cand = F.col("_lag").isin(*candidate_lags)
    aggs = [F.sum(F.when(F.col("_lag") == 0, F.col("_v")).otherwise(0)).cast("bigint").alias("actual"), F.max(cand).alias("_cand")]
    aggs += [F.sum(F.when(F.col("_lag") == n, F.col("_v")).otherwise(0)).cast("double").alias(f"lag_{n}") for n in sorted(set(lags))]
    return spread.groupBy(key, "b").agg(*aggs).where(F.col("_cand")).drop("_cand")
