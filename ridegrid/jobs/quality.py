"""Data-quality jobs over the raw trip tables and the curation results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.functions.timeparse import in_years
from ridegrid.jobs.common import TripSources
from ridegrid.operators.setops import union_all
from ridegrid.plans import quality
from ridegrid.session import fresh_dir
from ridegrid.settings import FHV, GREEN, YELLOW
from ridegrid.sources.tables import QUARANTINED, RAW_TRIP_TABLES, ZONE_SHAPES, table_path


def _raw(src: TripSources) -> dict[str, DataFrame]:
    return {name: src.table(name) for name in RAW_TRIP_TABLES}


def trip_time_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing, unparsed, parsed and out-of-range values per raw table and time column."""
    return quality.trip_time_quality(_raw(TripSources(spark, source_dir)))


def quarantine_bad_trips(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Set aside raw rows whose pickup is missing, unparsed or out of range.

    Each raw table is written once to ``target``, with its quarantined rows and the reason in a
    partition of their own. Together with the zone shapes, written beside them, ``target`` is a
    source folder: jobs that read it see the accepted rows only. Returns the quarantine summary
    (table, file, pickup text, reason).
    """
    src = TripSources(spark, source_dir)
    target = target or fresh_dir(spark, "validated")
    src.zone_shapes.write.parquet(table_path(target, ZONE_SHAPES))
    parts = []
    for name, df in _raw(src).items():
        marked = quality.mark_by_pickup(df, name)
        marked.write.partitionBy(QUARANTINED).parquet(table_path(target, name))
        held = spark.read.schema(marked.schema).parquet(table_path(target, name)).where(QUARANTINED)
        parts.append(quality.quarantine_summary(held, name))
    return union_all(*parts)


def unknown_zone_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips per table, trip end and location id that is missing or not a known zone."""
    src = TripSources(spark, source_dir)
    return quality.unknown_zone_ids(_raw(src), src.zone_shapes)


def late_file_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per table and file month whose pickup is in another month."""
    return quality.late_file_rows(_raw(TripSources(spark, source_dir)))


_CATEGORY_TABLES = {
    FHV: ("fhv_base_trips", "fhv_zone_trips"),
    GREEN: ("green_coord_trips", "green_zone_trips"),
    YELLOW: ("yellow_coord_trips", "yellow_zone_trips"),
}


def curation_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw, curated and merged rows per category: what de-duplication and filtering removed."""
    src = TripSources(spark, source_dir)
    raw = None
    for category, names in _CATEGORY_TABLES.items():
        for name in names:
            part = src.table(name).select(F.lit(category).alias("Category"))
            raw = part if raw is None else raw.unionByName(part)
    raw_counts = raw.groupBy("Category").agg(F.count(F.lit(1)).alias("raw_rows"))
    counts = src.trips.groupBy("Category").agg(
        F.count(F.lit(1)).alias("curated_rows"), F.count_if(in_years("pickup_datetime")).alias("merged_rows")
    )
    return (
        raw_counts.join(counts, "Category", "left")
        .select(
            "Category",
            *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) for c in ("raw_rows", "curated_rows", "merged_rows")],
        )
    )
