"""Forecast jobs: trailing-mean, exponential-smoothing and trained 10-minute forecasts."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from ridegrid.jobs.common import TripSources
from ridegrid.plans import demand, forecast, gap, reconcile, zones
from ridegrid.session import checkpoint_root, fresh_dir


def zone_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Next-bucket pickups per location as the mean of the previous six buckets."""
    return forecast.zone_demand_forecast(demand.zone_demand_10min(TripSources(spark, source_dir).trips))


def zone_gap_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Next-bucket gap per location as the mean gap of the previous six buckets."""
    return forecast.zone_gap_forecast(gap.zone_gap_10min(TripSources(spark, source_dir).trips))


def zone_demand_ewma_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Next-bucket pickups per location by exponential smoothing (alpha 0.3)."""
    return forecast.zone_demand_ewma_forecast(demand.zone_demand_10min(TripSources(spark, source_dir).trips))


def trained_demand_forecast(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Train on buckets before 2020-07 and predict the held-out half-year's next-bucket pickups.

    The feature table is checkpointed to the shared checkpoint folder before training, so the
    tree iterations rescan stored rows instead of recomputing curation, and a lost executor
    costs only its share of that table. Predictions and the model's and the six-bucket
    baseline's mean absolute errors are written under ``target``.
    """
    checkpoint_root(spark)
    features = forecast.demand_features(demand.zone_demand_10min(TripSources(spark, source_dir).trips)).checkpoint()
    predictions, report = forecast.trained_demand_forecast(features)
    target = target or fresh_dir(spark, "trained-demand-forecast")
    predictions.write.mode("errorifexists").parquet(f"{target}/predictions")
    spark.createDataFrame([(json.dumps(report),)], "report string").coalesce(1).write.mode("errorifexists").text(f"{target}/errors")
    return spark.read.parquet(f"{target}/predictions")


def forecast_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Errors of the 10-minute demand forecasts per location, beside that of always forecasting 0."""
    return forecast.forecast_accuracy(demand.zone_demand_10min(TripSources(spark, source_dir).trips))


def reconciled_demand_forecast(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Next-day pickups of locations, boroughs and the city, made to add up.

    The forecasts are written to ``<target>/forecasts`` and their mean absolute errors per level to ``<target>/errors``.
    """
    src = TripSources(spark, source_dir)
    target = target or fresh_dir(spark, "reconciled-forecasts")
    reconciled_demand = reconcile.reconciled_demand_forecast(src.trips, zones.unique_zone_lookup(src.zone_table))
    reconciled_demand.write.parquet(f"{target}/forecasts")
    forecasts = spark.read.schema(reconciled_demand.schema).parquet(f"{target}/forecasts")
    reconcile.forecast_errors(forecasts).write.parquet(f"{target}/errors")
    return forecasts
