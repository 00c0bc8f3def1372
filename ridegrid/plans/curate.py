"""Curation: every raw layout of a feed -> one de-duplicated, zone-enriched trip table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegrid.operators.conform import (
    COORDINATE_COLUMNS,
    FHV_PICKUP_ONLY,
    FHV_ZONE_IDS,
    GREEN_COORDINATES,
    GREEN_ZONE_IDS,
    YELLOW_COORDINATES,
    YELLOW_ZONE_IDS,
    RawLayout,
    conform,
)
from ridegrid.operators.enrich import enrich_trip_ends, zone_points
from ridegrid.operators.setops import union_distinct

CURATED_COLUMNS = (
    "pickup_datetime",
    "dropoff_datetime",
    "pulocationid",
    "dolocationid",
    "pickup_longitude",
    "pickup_latitude",
    "pickup_zone",
    "pickup_borough",
    "dropoff_longitude",
    "dropoff_latitude",
    "dropoff_zone",
    "dropoff_borough",
    "trip_distance",
)
# For-hire records carry no distance.
CURATED_FHV_COLUMNS = CURATED_COLUMNS[:-1]

# Which raw table holds which layout, per feed.
FHV_SOURCES = (("fhv_base_trips", FHV_PICKUP_ONLY), ("fhv_zone_trips", FHV_ZONE_IDS))
GREEN_SOURCES = (("green_coord_trips", GREEN_COORDINATES), ("green_zone_trips", GREEN_ZONE_IDS))
YELLOW_SOURCES = (("yellow_coord_trips", YELLOW_COORDINATES), ("yellow_zone_trips", YELLOW_ZONE_IDS))


def curate(
    sources: Sequence[tuple[DataFrame, RawLayout]],
    zone_table: DataFrame,
    with_distance: bool = True,
    broadcast_zones: bool | None = None,
) -> DataFrame:
    """Conform each layout, keep the distinct trips, then add zone values at both ends.

    The result is the set of distinct rows of (conformed trip x pickup zone row x drop-off zone
    row), NULL equal to NULL. De-duplicating the narrow conformed trips first and joining the
    distinct zone rows afterwards gives exactly that set, because every distinct trip meets
    distinct zone rows; the one shuffle then carries nine columns instead of thirteen, and the
    zone joins are broadcast hash joins that add no exchange.

    Coordinate layouts keep their recorded coordinates and get no zone; zone-id layouts take
    the coordinates of the zone centres. ``broadcast_zones`` passes a size check already made
    on the zone table; ``None`` checks it here.
    """
    trips = union_distinct(*[conform(df, layout) for df, layout in sources])
    return with_zones(trips, zone_table, with_distance, broadcast_zones)


def with_zones(trips: DataFrame, zone_table: DataFrame, with_distance: bool = True, broadcast_zones: bool | None = None, *keep: str) -> DataFrame:
    """Conformed trips with zone values at both ends: the curated columns, then those in ``keep``."""
    raw = {c: f"_raw_{c}" for c in COORDINATE_COLUMNS}
    trips = trips.withColumnsRenamed(raw)
    enriched = enrich_trip_ends(trips, zone_points(zone_table), broadcast=broadcast_zones)
    out = []
    for c in CURATED_COLUMNS:
        if c in raw:
            # Coordinate rows have NULL ids and so never match a zone; zone-id rows have NULL raw values.
            out.append(F.coalesce(F.col(raw[c]), F.col(c)).alias(c))
        elif c != "trip_distance" or with_distance:
            out.append(F.col(c))
    return enriched.select(*out, *keep)


def curate_fhv(base_trips: DataFrame, zone_trips: DataFrame, zone_table: DataFrame) -> DataFrame:
    """Pickup-only and zone-id for-hire trips (high-volume rides included) -> 12 columns."""
    return curate([(base_trips, FHV_PICKUP_ONLY), (zone_trips, FHV_ZONE_IDS)], zone_table, with_distance=False)


def curate_green(coord_trips: DataFrame, zone_trips: DataFrame, zone_table: DataFrame) -> DataFrame:
    """Coordinate and zone-id green-taxi trips -> 13 columns."""
    return curate([(coord_trips, GREEN_COORDINATES), (zone_trips, GREEN_ZONE_IDS)], zone_table)


def curate_yellow(coord_trips: DataFrame, zone_trips: DataFrame, zone_table: DataFrame) -> DataFrame:
    """Coordinate and zone-id yellow-taxi trips -> 13 columns."""
    return curate([(coord_trips, YELLOW_COORDINATES), (zone_trips, YELLOW_ZONE_IDS)], zone_table)


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the curated tables, used by the tests as an independent
# statement of the result: it joins first and de-duplicates afterwards, as plain SQL UNION does.
# It defines the common table expressions zone_table, curated_fhv, curated_green,
# curated_yellow, trips (all curated rows tagged with Category) and pickups (the merged table).


def _zone_table_sql() -> str:
    from ridegrid.functions.geo import NY_LONG_ISLAND as p

    n, big_f, rho0 = p.constants
    c2, c4, c6, c8 = p.series
    return f"""zone_xy AS (
  SELECT locationid,
         ((xmin + xmax) / 2) * {p.unit_m!r} - {p.false_easting_m!r} AS dx,
         {rho0!r} - (((ymin + ymax) / 2) * {p.unit_m!r} - {p.false_northing_m!r}) AS dy
  FROM zone_shapes
), zone_chi AS (
  SELECT locationid, dx, dy,
         pi() / 2 - 2 * atan(pow(sqrt(dx * dx + dy * dy) / {p.semi_major_m * big_f!r}, {1.0 / n!r})) AS chi
  FROM zone_xy
), zone_centres AS (
  SELECT locationid,
         degrees(chi + {c2!r} * sin(2 * chi) + {c4!r} * sin(4 * chi) + {c6!r} * sin(6 * chi) + {c8!r} * sin(8 * chi)) AS latitude,
         degrees(radians({p.lon0!r}) + atan2(dx, dy) / {n!r}) AS longitude
  FROM zone_chi
), zone_table AS (
  SELECT s.objectid, s.shape_leng, s.shape_area, s.zone, s.locationid, s.borough, c.latitude, c.longitude
  FROM zone_shapes s LEFT JOIN zone_centres c ON s.locationid = c.locationid
)"""


def trip_time_sql(column: str) -> str:
    """DuckDB expression parsing raw time text strictly, as :func:`parse_trip_time` does."""
    return (
        f"CASE WHEN regexp_full_match({column}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN try_strptime({column}, '%Y-%m-%d %H:%M:%S') END"
    )


def _branch_sql(table: str, layout: RawLayout, with_distance: bool) -> str:
    pick = trip_time_sql(layout.pickup)
    drop = trip_time_sql(layout.dropoff) if layout.dropoff else "CAST(NULL AS TIMESTAMP)"
    dist = [f"CAST({layout.distance} AS DOUBLE) AS trip_distance"] if with_distance else []
    if layout.coordinates:
        cols = [
            f"{pick} AS pickup_datetime",
            f"{drop} AS dropoff_datetime",
            "CAST(NULL AS BIGINT) AS pulocationid",
            "CAST(NULL AS BIGINT) AS dolocationid",
            "pickup_longitude",
            "pickup_latitude",
            "CAST(NULL AS VARCHAR) AS pickup_zone",
            "CAST(NULL AS VARCHAR) AS pickup_borough",
            "dropoff_longitude",
            "dropoff_latitude",
            "CAST(NULL AS VARCHAR) AS dropoff_zone",
            "CAST(NULL AS VARCHAR) AS dropoff_borough",
            *dist,
        ]
        return f"SELECT {', '.join(cols)} FROM {table}"
    do_id = f"t.{layout.dropoff_id}" if layout.dropoff_id else "CAST(NULL AS BIGINT)"
    cols = [
        f"{pick.replace(layout.pickup, 't.' + layout.pickup)} AS pickup_datetime",
        f"{drop.replace(layout.dropoff, 't.' + layout.dropoff) if layout.dropoff else drop} AS dropoff_datetime",
        f"t.{layout.pickup_id} AS pulocationid",
        f"{do_id} AS dolocationid",
        "pu.longitude AS pickup_longitude",
        "pu.latitude AS pickup_latitude",
        "pu.zone AS pickup_zone",
        "pu.borough AS pickup_borough",
        "dz.longitude AS dropoff_longitude",
        "dz.latitude AS dropoff_latitude",
        "dz.zone AS dropoff_zone",
        "dz.borough AS dropoff_borough",
        *[f"t.{c}" for c in ([layout.distance] if with_distance else [])],
    ]
    return (
        f"SELECT {', '.join(cols)} FROM {table} t "
        f"LEFT JOIN zone_table pu ON pu.locationid = t.{layout.pickup_id} "
        f"LEFT JOIN zone_table dz ON dz.locationid = {do_id}"
    )


def _feed_sql(name: str, sources, with_distance: bool = True) -> str:
    body = "\n  UNION\n  ".join(_branch_sql(t, layout, with_distance) for t, layout in sources)
    return f"{name} AS (\n  {body}\n)"


CURATED_SQL = "WITH " + ",\n".join(
    [
        _zone_table_sql(),
        _feed_sql("curated_fhv", FHV_SOURCES, with_distance=False),
        _feed_sql("curated_green", GREEN_SOURCES),
        _feed_sql("curated_yellow", YELLOW_SOURCES),
        """trips AS (
  SELECT 'FHV' AS Category, *, CAST(NULL AS DOUBLE) AS trip_distance FROM curated_fhv
  UNION ALL SELECT 'Green' AS Category, * FROM curated_green
  UNION ALL SELECT 'Yellow' AS Category, * FROM curated_yellow
), pickups AS (
  SELECT Category, pickup_datetime, pickup_zone,
         strftime(pickup_datetime, '%Y') AS year, strftime(pickup_datetime, '%m') AS month,
         strftime(pickup_datetime, '%d') AS day
  FROM trips
  WHERE pickup_datetime >= TIMESTAMP '2015-01-01 00:00:00' AND pickup_datetime < TIMESTAMP '2021-01-01 00:00:00'
)""",
    ]
)

CURATE_FHV_SQL = CURATED_SQL + "\nSELECT * FROM curated_fhv"
CURATE_GREEN_SQL = CURATED_SQL + "\nSELECT * FROM curated_green"
CURATE_YELLOW_SQL = CURATED_SQL + "\nSELECT * FROM curated_yellow"
BUILD_ZONE_TABLE_SQL = CURATED_SQL + "\nSELECT * FROM zone_table"
ZONE_LOOKUP_UNIQUE_SQL = CURATED_SQL + """
SELECT locationid, zone, borough, latitude, longitude FROM (
  SELECT *, row_number() OVER (PARTITION BY locationid
            ORDER BY zone COLLATE "C" ASC NULLS FIRST, borough COLLATE "C" ASC NULLS FIRST,
                     latitude ASC NULLS FIRST, longitude ASC NULLS FIRST) AS rn
  FROM zone_table
) WHERE rn = 1"""
ZONE_ID_CONFLICTS_SQL = """
SELECT locationid, COUNT(*) AS shapes, COUNT(DISTINCT zone) AS zone_names, COUNT(*) * COUNT(*) AS zone_rows
FROM zone_shapes GROUP BY locationid HAVING COUNT(*) >= 2"""
