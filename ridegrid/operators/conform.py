"""Raw layouts described as data, and one ``conform`` that maps any of them to trip columns.

A raw layout names which source columns hold the pickup and drop-off times, the two location
ids, the recorded coordinates and the distance. Columns are bound by name (case-insensitively,
as Spark resolves names), never by position, so reordered or re-cased headers bind correctly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegrid.functions.timeparse import parse_trip_time

COORDINATE_COLUMNS = ("pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude")

# The conformed trip before zone enrichment. Raw coordinates are kept in the four coordinate
# columns; zone-id rows leave them NULL and take the zone centres at enrichment.
TRIP_COLUMNS = (
    "pickup_datetime",
    "dropoff_datetime",
    "pulocationid",
    "dolocationid",
    *COORDINATE_COLUMNS,
    "trip_distance",
)


@dataclass(frozen=True)
class RawLayout:
    """Where a raw layout keeps each trip field; ``None`` means the layout lacks it."""

    name: str
    pickup: str
    dropoff: str | None = None
    pickup_id: str | None = None
    dropoff_id: str | None = None
    coordinates: tuple[str, str, str, str] | None = None
    distance: str | None = None


FHV_PICKUP_ONLY = RawLayout("fhv_pickup_only", pickup="pickup_date", pickup_id="locationid")
FHV_ZONE_IDS = RawLayout(
    "fhv_zone_ids",
    pickup="pickup_datetime",
    dropoff="dropoff_datetime",
    pickup_id="pulocationid",
    dropoff_id="dolocationid",
)
GREEN_COORDINATES = RawLayout(
    "green_coordinates",
    pickup="lpep_pickup_datetime",
    dropoff="lpep_dropoff_datetime",
    coordinates=COORDINATE_COLUMNS,
    distance="trip_distance",
)
GREEN_ZONE_IDS = RawLayout(
    "green_zone_ids",
    pickup="lpep_pickup_datetime",
    dropoff="lpep_dropoff_datetime",
    pickup_id="pulocationid",
    dropoff_id="dolocationid",
    distance="trip_distance",
)
YELLOW_COORDINATES = RawLayout(
    "yellow_coordinates",
    pickup="tpep_pickup_datetime",
    dropoff="tpep_dropoff_datetime",
    coordinates=COORDINATE_COLUMNS,
    distance="trip_distance",
)
YELLOW_ZONE_IDS = RawLayout(
    "yellow_zone_ids",
    pickup="tpep_pickup_datetime",
    dropoff="tpep_dropoff_datetime",
    pickup_id="pulocationid",
    dropoff_id="dolocationid",
    distance="trip_distance",
)


def layout_of(category: str, kind: str) -> RawLayout:
    """The layout of one category's files from its kind, as :func:`classify_layout` names it."""
    prefix = {"Green": "lpep_", "Yellow": "tpep_"}.get(category, "")
    if kind == "pickup_only":
        return FHV_PICKUP_ONLY
    ids = ("pulocationid", "dolocationid") if kind == "zone_ids" else (None, None)
    coordinates = COORDINATE_COLUMNS if kind == "coordinates" else None
    distance = "trip_distance" if prefix else None
    return RawLayout(f"{category} {kind}", f"{prefix}pickup_datetime", f"{prefix}dropoff_datetime", *ids, coordinates, distance)


def conform(df: DataFrame, layout: RawLayout, *keep: str) -> DataFrame:
    """Select, parse and rename one raw layout into :data:`TRIP_COLUMNS`, then the columns in ``keep``.

    Fields that the layout or the rows lack are NULL, and so are values that are not of a
    field's type.
    """
    present = {c.lower() for c in df.columns}

    def typed(name: str | None, spark_type: str) -> Column:
        if name is None or name not in present:
            return F.lit(None).cast(spark_type)
        return parse_trip_time(name) if spark_type == "timestamp" else F.col(name).try_cast(spark_type)

    coords = layout.coordinates or (None, None, None, None)
    return df.select(
        typed(layout.pickup, "timestamp").alias("pickup_datetime"),
        typed(layout.dropoff, "timestamp").alias("dropoff_datetime"),
        typed(layout.pickup_id, "bigint").alias("pulocationid"),
        typed(layout.dropoff_id, "bigint").alias("dolocationid"),
        *[typed(src, "double").alias(dst) for src, dst in zip(coords, COORDINATE_COLUMNS)],
        typed(layout.distance, "double").alias("trip_distance"),
        *keep,
    )


def classify_layout(column_names: Column) -> Column:
    """Layout of a schema version from its lower-cased column names (an array column).

    The first rule that applies wins: pickup-only, zone ids, coordinates, else ``other``.
    """

    def has(*names: str) -> Column:
        cond = F.lit(True)
        for n in names:
            cond = cond & F.array_contains(column_names, n)
        return cond

    return (
        F.when(has("pickup_date", "locationid"), "pickup_only")
        .when(has("pulocationid", "dolocationid"), "zone_ids")
        .when(has(*COORDINATE_COLUMNS), "coordinates")
        .otherwise("other")
    )
