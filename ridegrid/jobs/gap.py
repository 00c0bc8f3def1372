"""Jobs over curated trips: gap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridegrid.jobs.common import TripSources
from ridegrid.plans import gap


def zone_gap_10min(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pickups minus drop-offs per location and 10-minute bucket."""
    return gap.zone_gap_10min(TripSources(spark, source_dir).trips)


def zone_gap_sliding_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gap per location over sliding one-hour windows every ten minutes."""
    return gap.zone_gap_sliding_hour(TripSources(spark, source_dir).trips)


def daily_zone_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gap per location and calendar date."""
    return gap.daily_zone_gap(TripSources(spark, source_dir).trips)


def borough_daily_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gap per borough and calendar date."""
    return gap.borough_daily_gap(TripSources(spark, source_dir).trips)


def weekday_hour_gap_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average gap per location, weekday and hour."""
    return gap.weekday_hour_gap_profile(TripSources(spark, source_dir).trips)


def daily_gap_hotspots(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five locations with the largest gap per date, ties kept."""
    return gap.daily_gap_hotspots(gap.daily_zone_gap(TripSources(spark, source_dir).trips))


def zone_gap_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gap of every bucket between a location's first and last event, and its change."""
    return gap.zone_gap_change(gap.zone_gap_10min(TripSources(spark, source_dir).trips))


def zone_gap_change_window(spark: SparkSession, source_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Changes of the gap between ``start`` (inclusive) and ``end``, without the empty buckets."""
    return gap.zone_gap_change_window(gap.zone_gap_10min(TripSources(spark, source_dir).trips), start, end)
