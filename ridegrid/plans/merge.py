"""The merged pickup table: the three curated tables tagged by category, 2015-2020 only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegrid.functions.timeparse import date_parts, in_years
from ridegrid.operators.setops import union_all
from ridegrid.plans.curate import CURATED_COLUMNS, CURATED_SQL
from ridegrid.settings import FHV, FIRST_YEAR, GREEN, LAST_YEAR, YELLOW

MERGED_COLUMNS = ("Category", "pickup_datetime", "pickup_zone", "year", "month", "day")


def tag_pickups(curated: DataFrame, category: str) -> DataFrame:
    """Keep pickup time and zone and add the ``Category`` tag."""
    return curated.select(F.lit(category).alias("Category"), "pickup_datetime", "pickup_zone")


def tag_trips(curated: DataFrame, category: str) -> DataFrame:
    """``Category`` plus all 13 curated columns; a table without distance gets NULL."""
    cols = [F.col(c) if c in curated.columns else F.lit(None).cast("double").alias(c) for c in CURATED_COLUMNS]
    return curated.select(F.lit(category).alias("Category"), *cols)


def tagged_trips(fhv: DataFrame, green: DataFrame, yellow: DataFrame) -> DataFrame:
    """All curated trips with their category; repeats across categories are kept."""
    return union_all(tag_trips(fhv, FHV), tag_trips(green, GREEN), tag_trips(yellow, YELLOW))


def merge_pickups(
    fhv: DataFrame,
    green: DataFrame,
    yellow: DataFrame,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Bag union of the tagged pickups in the year range, with zero-padded date parts.

    Repeated rows stay (they are separate trips); NULL pickups and NULL zones are handled as
    the range filter and the zone values dictate: the first drop out, the second stay.
    """
    tagged = union_all(tag_pickups(fhv, FHV), tag_pickups(green, GREEN), tag_pickups(yellow, YELLOW))
    return tagged.where(in_years("pickup_datetime", first_year, last_year)).select(
        "Category", "pickup_datetime", "pickup_zone", *date_parts("pickup_datetime")
    )


MERGE_PICKUPS_SQL = CURATED_SQL + "\nSELECT * FROM pickups"
CURATION_ROW_COUNTS_SQL = CURATED_SQL + """
, raw AS (
  SELECT 'FHV' AS Category, COUNT(*) AS n FROM fhv_base_trips UNION ALL SELECT 'FHV', COUNT(*) FROM fhv_zone_trips
  UNION ALL SELECT 'Green', COUNT(*) FROM green_coord_trips UNION ALL SELECT 'Green', COUNT(*) FROM green_zone_trips
  UNION ALL SELECT 'Yellow', COUNT(*) FROM yellow_coord_trips UNION ALL SELECT 'Yellow', COUNT(*) FROM yellow_zone_trips
)
SELECT r.Category, r.raw_rows, c.curated_rows, COALESCE(m.merged_rows, 0) AS merged_rows
FROM (SELECT Category, SUM(n)::BIGINT AS raw_rows FROM raw GROUP BY ALL) r
LEFT JOIN (SELECT Category, COUNT(*) AS curated_rows FROM trips GROUP BY ALL) c USING (Category)
LEFT JOIN (SELECT Category, COUNT(*) AS merged_rows FROM pickups GROUP BY ALL) m USING (Category)"""

AD_HOC_SQL_SQL = CURATED_SQL + """
SELECT Category, year, COUNT(*) AS pickups,
       AVG(CAST(CASE WHEN pickup_zone IS NULL THEN 1 ELSE 0 END AS DOUBLE)) AS null_zone_share,
       COUNT(DISTINCT pickup_zone) AS zones
FROM pickups GROUP BY Category, year"""
