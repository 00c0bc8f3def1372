"""Catalog jobs: register the raw and curated tables, and run analysts' SQL over named views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridegrid.jobs import curation
from ridegrid.jobs.common import TripSources
from ridegrid.session import fresh_dir
from ridegrid.sources.catalog import ensure_database, query, register_parquet_table
from ridegrid.sources.tables import FEED_FILES, RAW_TRIP_TABLES, ZONE_SHAPES, table_path


def register_tables(spark: SparkSession, source_dir: str, database: str = "trips", work_dir: str | None = None) -> DataFrame:
    """Register every raw table and freshly written curated tables in ``database``.

    Returns one row per registered table with its location and inferred columns, read from
    the session catalog.
    """
    work_dir = work_dir or fresh_dir(spark, "catalog")
    ensure_database(spark, database, f"{work_dir}/database")
    locations = {name: table_path(source_dir, name) for name in (*RAW_TRIP_TABLES, ZONE_SHAPES, FEED_FILES)}
    for name, job in (("curated_fhv", curation.curate_fhv), ("curated_green", curation.curate_green), ("curated_yellow", curation.curate_yellow)):
        locations[name] = f"{work_dir}/{name}"
        job(spark, source_dir, target=locations[name])
    for name, path in locations.items():
        register_parquet_table(spark, database, name, path)
    rows = []
    for name, path in locations.items():
        cols = spark.catalog.listColumns(f"{database}.{name}")
        rows.append((database, name, path, len(cols), ", ".join(f"{c.name} {c.dataType}" for c in cols)))
    schema = "database string, table_name string, location string, column_count int, columns string"
    return spark.createDataFrame(rows, schema)


# A question analysts ask of the merged table: yearly pickups and the share without a zone.
ANALYST_SQL = """
SELECT Category, year, COUNT(*) AS pickups,
       AVG(CAST(CASE WHEN pickup_zone IS NULL THEN 1 ELSE 0 END AS DOUBLE)) AS null_zone_share,
       COUNT(DISTINCT pickup_zone) AS zones
FROM pickups
GROUP BY Category, year
"""


def ad_hoc_sql(spark: SparkSession, source_dir: str, sql: str = ANALYST_SQL) -> DataFrame:
    """Name the curated and merged tables as views and run ``sql`` over them."""
    src = TripSources(spark, source_dir)
    return query(
        spark,
        sql,
        curated_fhv=src.curated_fhv,
        curated_green=src.curated_green,
        curated_yellow=src.curated_yellow,
        trips=src.trips,
        pickups=src.pickups,
    )
