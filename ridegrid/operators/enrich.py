"""Zone enrichment: left joins of trips to the zone table by location id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegrid.operators.sizing import DEFAULT_BROADCAST_ROWS

ZONE_VALUE_COLUMNS = ("longitude", "latitude", "zone", "borough")


def zone_points(zone_table: DataFrame) -> DataFrame:
    """The distinct (locationid, zone, borough, latitude, longitude) rows used for enrichment.

    Repeated zone rows add nothing to a de-duplicated result, so they are dropped once here
    instead of multiplying trips before the de-duplication.
    """
    return zone_table.select("locationid", "zone", "borough", "latitude", "longitude").distinct()


def enrich_end(
    trips: DataFrame,
    points: DataFrame,
    key: str,
    role: str,
    broadcast: bool | None = None,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Add ``<role>_longitude``, ``_latitude``, ``_zone`` and ``_borough`` by ``key``.

    A left join: a NULL or unknown id keeps its row with NULL zone values, and an id on several
    zone rows yields one row per match. The zone side is broadcast when ``broadcast`` is true,
    or, when it is ``None``, after checking that it has at most ``max_broadcast_rows`` rows.
    """
    side = points.select(
        F.col("locationid").alias(f"_{role}_locationid"),
        *[F.col(c).alias(f"{role}_{c}") for c in ZONE_VALUE_COLUMNS],
    )
    if broadcast is None:
        broadcast = points.count() <= max_broadcast_rows
    if broadcast:
        side = F.broadcast(side)
    joined = trips.join(side, trips[key] == side[f"_{role}_locationid"], "left")
    return joined.drop(f"_{role}_locationid")


def enrich_trip_ends(
    trips: DataFrame,
    points: DataFrame,
    broadcast: bool | None = None,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Join the zone table twice: pickup by ``pulocationid``, drop-off by ``dolocationid``.

    The size of the zone side is checked once (unless ``broadcast`` is given); both joins then
    share one broadcast.
    """
    small = points.count() <= max_broadcast_rows if broadcast is None else broadcast
    out = enrich_end(trips, points, "pulocationid", "pickup", broadcast=small)
    return enrich_end(out, points, "dolocationid", "dropoff", broadcast=small)
