"""Demand jobs over the merged pickups and the curated trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridegrid.jobs.common import TripSources
from ridegrid.plans import demand


def daily_zone_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pickups per category, day and pickup zone: the flagship dashboard table."""
    return demand.daily_zone_demand(TripSources(spark, source_dir).pickups)


def daily_demand_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pickups per category and day."""
    return demand.daily_demand_by_category(TripSources(spark, source_dir).pickups)


def monthly_borough_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pickups per category, month and pickup borough."""
    return demand.monthly_borough_demand(TripSources(spark, source_dir).trips)


def hourly_demand_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly rhythm: pickups per category, weekday and hour, and per calendar date."""
    return demand.hourly_demand_profile(TripSources(spark, source_dir).pickups)


def hourly_zone_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pickups per category, location id and clock hour."""
    return demand.hourly_zone_demand(TripSources(spark, source_dir).trips)


def zone_demand_10min(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pickups per location id and 10-minute bucket."""
    return demand.zone_demand_10min(TripSources(spark, source_dir).trips)


def zone_dropoffs_10min(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drop-offs per location id and 10-minute bucket."""
    return demand.zone_dropoffs_10min(TripSources(spark, source_dir).trips)


def top_pickup_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten busiest pickup zones per category and month, ties kept."""
    return demand.top_pickup_zones(TripSources(spark, source_dir).pickups)


def zone_peak_bucket(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each location's busiest 10-minute bucket."""
    return demand.zone_peak_bucket(demand.zone_demand_10min(TripSources(spark, source_dir).trips))


def weekly_rolling_zone_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily zone pickups with a trailing seven-day total."""
    return demand.weekly_rolling_zone_demand(TripSources(spark, source_dir).pickups)


def demand_month_over_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly pickups per category and the change from the month before."""
    return demand.demand_month_over_month(TripSources(spark, source_dir).pickups)


def category_share_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """For-hire share of pickups per month and pickup borough."""
    return demand.category_share_monthly(TripSources(spark, source_dir).trips)


def borough_od_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly trips between pickup and drop-off boroughs."""
    return demand.borough_od_monthly(TripSources(spark, source_dir).trips)


def od_flows_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly flows between pickup and drop-off location ids, with mean distance."""
    return demand.od_flows_monthly(TripSources(spark, source_dir).trips)


def category_gap_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """For-hire minus taxi pickups per pickup zone and month."""
    return demand.category_gap_monthly(TripSources(spark, source_dir).pickups)


def null_zone_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of merged pickups without a zone per category and month."""
    return demand.null_zone_share(TripSources(spark, source_dir).pickups)


def zone_demand_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Location-days more than three standard deviations above the location's daily mean."""
    return demand.zone_demand_anomalies(TripSources(spark, source_dir).trips)
