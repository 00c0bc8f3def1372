"""Jobs over curated trips: vehicles under way, moves of spare vehicles, service areas and lasting changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridegrid.jobs.common import TripSources
from ridegrid.plans import changes, communities, fleet, gap


def trips_under_way(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vehicles busy with trips from each location, per 10-minute bucket."""
    return fleet.trips_under_way(TripSources(spark, source_dir).trips)


def vehicle_rebalancing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which locations send spare vehicles where, per 10-minute bucket, with the least driving."""
    src = TripSources(spark, source_dir)
    return fleet.vehicle_rebalancing(gap.zone_gap_10min(src.trips), src.zone_shapes)


def zone_communities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of locations whose trips mostly stay among themselves."""
    return communities.zone_communities(TripSources(spark, source_dir).trips)


def demand_change_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Steady segments of each location's daily pickups."""
    return changes.demand_change_points(TripSources(spark, source_dir).trips)
