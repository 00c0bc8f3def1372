"""Per-trip features: travel time and speed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def travel_seconds(pickup: str = "pickup_datetime", dropoff: str = "dropoff_datetime") -> Column:
    """Drop-off minus pickup in whole seconds; NULL if either is NULL, negative if reversed."""
    return (F.unix_seconds(F.col(dropoff)) - F.unix_seconds(F.col(pickup))).cast("bigint")


def speed_known(distance: str = "trip_distance", seconds: Column | None = None) -> Column:
    """A speed exists only with a distance and a positive travel time."""
    secs = travel_seconds() if seconds is None else seconds
    return F.col(distance).isNotNull() & secs.isNotNull() & (secs > 0)


def speed_mph(distance: str = "trip_distance", seconds: Column | None = None) -> Column:
    """Miles per hour, or NULL when the speed is not known."""
    secs = travel_seconds() if seconds is None else seconds
    return F.when(speed_known(distance, secs), F.col(distance) * F.lit(3600.0) / secs)
