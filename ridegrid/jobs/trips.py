"""Jobs over curated trips: trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridegrid.jobs.common import TripSources
from ridegrid.plans import trips


def trip_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every curated trip with travel time in seconds and speed in mph."""
    return trips.trip_features(TripSources(spark, source_dir).trips)


def clean_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curated trips without outliers (out-of-range pickup, 60 s or less, over 50 mph)."""
    return trips.clean_trips(TripSources(spark, source_dir).trips)


def outlier_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curated trips kept and dropped by each outlier rule, per category."""
    return trips.outlier_summary(TripSources(spark, source_dir).trips)


def hourly_speed_by_borough(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean speed of clean trips per pickup borough and hour of day."""
    return trips.hourly_speed_by_borough(TripSources(spark, source_dir).trips)


def trip_distance_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean trips per category in one-mile distance bins."""
    return trips.trip_distance_histogram(TripSources(spark, source_dir).trips)


def yearly_trip_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly clean trips, mean distance and mean travel time per category."""
    return trips.yearly_trip_summary(TripSources(spark, source_dir).trips)


def approx_trip_duration_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate travel-time percentiles per category and month."""
    return trips.approx_trip_duration_quantiles(TripSources(spark, source_dir).trips)


def approx_median_speed_by_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median speed per pickup location."""
    return trips.approx_median_speed_by_zone(TripSources(spark, source_dir).trips)


def approx_distinct_od_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate number of distinct location pairs per month."""
    return trips.approx_distinct_od_pairs(TripSources(spark, source_dir).trips)


def trip_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-percent Bernoulli sample of clean trips."""
    return trips.trip_sample(TripSources(spark, source_dir).trips)
