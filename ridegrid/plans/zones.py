"""The zone table: shape attributes plus the latitude and longitude of each box centre."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridegrid.functions.geo import NY_LONG_ISLAND, LambertConic, bbox_centre, projected, with_lat_lon
from ridegrid.operators.sizing import broadcast_if_small

ZONE_TABLE_COLUMNS = ("objectid", "shape_leng", "shape_area", "zone", "locationid", "borough", "latitude", "longitude")


def zone_centres(shapes: DataFrame, proj: LambertConic = NY_LONG_ISLAND, within: tuple[str, ...] = ()) -> DataFrame:
    """One (locationid, latitude, longitude) per shape, from its bounding-box midpoint."""
    x, y = bbox_centre()
    centres = shapes.select(*within, "locationid", x.alias("_x"), y.alias("_y"))
    return with_lat_lon(centres, "_x", "_y", proj, keep=(*within, "locationid"))


def build_zone_table(
    shapes: DataFrame, proj: LambertConic = NY_LONG_ISLAND, unique_ids: bool = False, within: tuple[str, ...] = ()
) -> DataFrame:
    """Every shape's attributes joined to the centre of every shape with the same location id.

    An id on k shapes therefore gives k*k rows, as a plain equi-join of attributes to centres
    does; ``unique_ids=True`` keeps one row per id instead (see :func:`unique_zone_lookup`).
    Names are kept exactly as stored. ``within`` names columns that tell separate maps apart,
    where ids mean something only within their own map.
    """
    attributes = shapes.select(*within, "objectid", "shape_leng", "shape_area", "zone", "locationid", "borough")
    centres = broadcast_if_small(zone_centres(shapes, proj, within))
    table = attributes.join(centres, [*within, "locationid"], "left").select(*within, *ZONE_TABLE_COLUMNS)
    if unique_ids:
        return unique_zone_lookup(table)
    return table


def unique_zone_lookup(zone_table: DataFrame) -> DataFrame:
    """One row per location id: the first by zone, borough, latitude, longitude (NULLs first)."""
    order = [F.col(c).asc_nulls_first() for c in ("zone", "borough", "latitude", "longitude")]
    w = Window.partitionBy("locationid").orderBy(*order)
    return (
        zone_table.select("locationid", "zone", "borough", "latitude", "longitude")
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )


def zone_id_conflicts(shapes: DataFrame) -> DataFrame:
    """Location ids on two or more shapes, which multiply enriched trips."""
    return (
        shapes.groupBy("locationid")
        .agg(F.count(F.lit(1)).alias("shapes"), F.countDistinct("zone").alias("zone_names"))
        .where(F.col("shapes") >= 2)
        .select("locationid", "shapes", "zone_names", (F.col("shapes") * F.col("shapes")).alias("zone_rows"))
    )


def locate_points(trips: DataFrame, shapes: DataFrame, role: str, proj: LambertConic = NY_LONG_ISLAND, cells: int = 64) -> DataFrame:
    """Fill one trip end's location id, zone and borough from its recorded coordinates.

    The zone is the shape whose box holds the point; of several, the one with the nearest box
    centre, then the lowest ``objectid``. A point in no box or without valid degrees gets NULLs.

    Boxes are listed once for each cell of a square grid that they touch, so a point looks up one
    cell and compares the few boxes there; trips are neither shuffled nor multiplied.
    """
    extent = shapes.agg(F.max(F.greatest(F.col("xmax") - F.col("xmin"), F.col("ymax") - F.col("ymin"))).alias("widest")).first()
    size = max(float(extent["widest"] or 0), 1.0) * 4 / cells

    def cell(name: str) -> Column:
        return F.floor(F.col(name) / size)

    x, y = bbox_centre()
    zone = F.struct("xmin", "ymin", "xmax", "ymax", x.alias("x"), y.alias("y"), "objectid", "locationid", "zone", "borough")
    columns = F.explode(F.sequence(cell("xmin"), cell("xmax"))).alias("_cx")
    grid = shapes.select(zone.alias("_zone"), columns).select("_zone", "_cx", F.explode(F.sequence(F.floor(F.col("_zone.ymin") / size), F.floor(F.col("_zone.ymax") / size))).alias("_cy"))
    grid = broadcast_if_small(grid.groupBy("_cx", "_cy").agg(F.collect_list("_zone").alias("_zones")))

    longitude, latitude = F.col(f"{role}_longitude"), F.col(f"{role}_latitude")
    valid = (F.abs(longitude) <= 180) & (F.abs(latitude) <= 90)
    px, py = projected(longitude, latitude, proj)
    placed = trips.withColumns({"_px": F.when(valid, px), "_py": F.when(valid, py)})
    placed = placed.withColumns({"_cx": cell("_px"), "_cy": cell("_py")}).join(grid, ["_cx", "_cy"], "left")
    inside = F.filter("_zones", lambda z: F.col("_px").between(z["xmin"], z["xmax"]) & F.col("_py").between(z["ymin"], z["ymax"]))
    ranked = F.transform(inside, lambda z: F.struct(F.hypot(F.col("_px") - z["x"], F.col("_py") - z["y"]), z["objectid"], z["locationid"], z["zone"], z["borough"]))
    placed = placed.withColumn("_found", F.array_min(ranked))
    key = {"pickup": "pulocationid", "dropoff": "dolocationid"}[role]
    found = {key: "locationid", f"{role}_zone": "zone", f"{role}_borough": "borough"}
    return placed.withColumns({name: F.col(f"_found.{field}") for name, field in found.items()}).select(*trips.columns)



def outline_centres(shapes: DataFrame, proj: LambertConic = NY_LONG_ISLAND) -> DataFrame:
    """Per decoded shape: the area that its outline encloses, where its centre of gravity lies, and
    how far the middle of its bounding box is off.

    ``shapes`` comes from :func:`ridegrid.sources.shapes.decode_archives`.
    """
    x, y = bbox_centre()
    off = F.hypot(F.col("centre_x") - x, F.col("centre_y") - y)
    keep = ("path", "shape_number", "locationid", "area", "feet_off")
    located = with_lat_lon(shapes.withColumn("feet_off", off), "centre_x", "centre_y", proj, keep=keep)
    return located.select("path", "shape_number", "locationid", "area", "latitude", "longitude", "feet_off")


def zone_table_history(maps: DataFrame, least_feet: float = 100.0) -> DataFrame:
    """Zones that were split, moved or renamed from one map of a place to its next.

    A zone is a location id within one map; its box encloses all its shapes. ``split`` gives one row for each part: the
    zone itself, if it still exists, and every new zone whose centre lies in its old box (of several
    boxes, that with the nearest centre). ``moved`` means that the centre of an undivided zone shifted
    by more than ``least_feet``, ``renamed`` that more than letter case and outer blanks changed.
    """
    edition = ["place_id", "valid_from"]
    zones = maps.groupBy(*edition, "locationid").agg(
        *[F.min(c).alias(c) for c in ("xmin", "ymin")], *[F.max(c).alias(c) for c in ("xmax", "ymax")], F.min("zone").alias("zone")
    )
    x, y = bbox_centre()
    zones = zones.withColumns({"x": x, "y": y})
    dates = zones.select(*edition).distinct()
    following = dates.withColumn("next", F.lead("valid_from").over(Window.partitionBy("place_id").orderBy("valid_from")))
    old = zones.join(following, edition).where("next is not null").drop("valid_from").withColumnRenamed("next", "valid_from")
    new = zones.select(*edition, F.col("locationid").alias("new_locationid"), F.col("zone").alias("new_zone"), F.col("x").alias("new_x"), F.col("y").alias("new_y"))
    feet = F.hypot(F.col("new_x") - F.col("x"), F.col("new_y") - F.col("y"))

    same = old.join(new.withColumn("locationid", F.col("new_locationid")), [*edition, "locationid"])
    added = new.join(old.select(*edition, F.col("locationid").alias("new_locationid")), [*edition, "new_locationid"], "left_anti")
    inside = added.join(old, edition).where("new_x between xmin and xmax and new_y between ymin and ymax")
    nearest = Window.partitionBy(*edition, "new_locationid").orderBy(feet, "locationid")
    inside = inside.withColumn("_rank", F.row_number().over(nearest)).where("_rank = 1")
    columns = [*edition, "locationid", "new_locationid", F.col("zone").alias("old_zone"), "new_zone", feet.alias("feet")]
    parts = same.select(*columns).union(inside.select(*columns))
    parts = parts.withColumn("_parts", F.count("*").over(Window.partitionBy(*edition, "locationid")))

    is_itself = F.col("locationid") == F.col("new_locationid")
    name, new_name = F.lower(F.trim("old_zone")), F.lower(F.trim("new_zone"))
    changes = {
        "split": F.col("_parts") > 1,
        "moved": is_itself & (F.col("_parts") == 1) & (F.col("feet") > least_feet),
        "renamed": is_itself & ~name.eqNullSafe(new_name),
    }
    found = F.array_compact(F.array(*[F.when(holds, F.lit(change)) for change, holds in changes.items()]))
    return parts.withColumn("change", F.explode(found)).select(*edition, "locationid", "change", "new_locationid", "old_zone", "new_zone", "feet")


ZONE_TABLE_HISTORY_SQL = """
WITH zones AS (
  SELECT place_id, valid_from, locationid, MIN(xmin) AS x0, MIN(ymin) AS y0, MAX(xmax) AS x1, MAX(ymax) AS y1, MIN(zone) AS zone
  FROM zone_maps GROUP BY ALL
), located AS (
  SELECT *, (x0 + x1) / 2 AS x, (y0 + y1) / 2 AS y,
         (SELECT MIN(m.valid_from) FROM zone_maps m WHERE m.place_id = zones.place_id AND m.valid_from > zones.valid_from) AS next
  FROM zones
), pairs AS (
  SELECT o.place_id, o.next AS valid_from, o.locationid, n.locationid AS new_locationid, o.zone AS old_zone, n.zone AS new_zone,
         sqrt((n.x - o.x) ** 2 + (n.y - o.y) ** 2) AS feet, o.locationid = n.locationid AS itself,
         n.x BETWEEN o.x0 AND o.x1 AND n.y BETWEEN o.y0 AND o.y1
           AND NOT EXISTS (SELECT 1 FROM zones z WHERE z.place_id = o.place_id AND z.valid_from = o.valid_from AND z.locationid = n.locationid) AS inside
  FROM located o JOIN located n ON n.place_id = o.place_id AND n.valid_from = o.next
), parts AS (
  SELECT * FROM pairs WHERE itself
  UNION ALL
  SELECT * FROM pairs WHERE inside QUALIFY row_number() OVER (PARTITION BY place_id, valid_from, new_locationid ORDER BY feet, locationid) = 1
), counted AS (SELECT *, COUNT(*) OVER (PARTITION BY place_id, valid_from, locationid) AS n_parts FROM parts)
SELECT place_id, valid_from, locationid, change, new_locationid, old_zone, new_zone, feet FROM (
  SELECT *, 'split' AS change FROM counted WHERE n_parts > 1
  UNION ALL SELECT *, 'moved' FROM counted WHERE itself AND n_parts = 1 AND feet > 100
  UNION ALL SELECT *, 'renamed' FROM counted WHERE itself AND lower(trim(old_zone)) IS DISTINCT FROM lower(trim(new_zone))
)"""
