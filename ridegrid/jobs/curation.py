"""Curation and merge jobs that write their tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridegrid.jobs.common import TripSources
from ridegrid.plans.merge import MERGED_COLUMNS
from ridegrid.session import fresh_dir
from ridegrid.sources.sinks import write_by_day, write_curated
from ridegrid.sources.tables import CURATED_FHV, CURATED_GREEN, CURATED_YELLOW, ZONE_SHAPES, has_table, table_path

MERGED_SCHEMA = "Category string, pickup_datetime timestamp, pickup_zone string, year string, month string, day string"


def _written(spark: SparkSession, df: DataFrame, purpose: str, target: str | None) -> DataFrame:
    path = write_curated(df, target or fresh_dir(spark, purpose))
    return spark.read.parquet(path)


def curate_fhv(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Both for-hire layouts -> one de-duplicated, zone-enriched 12-column table (Parquet)."""
    return _written(spark, TripSources(spark, source_dir).curated_fhv, "curated-fhv", target)


def curate_green(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Both green-taxi layouts -> one de-duplicated, zone-enriched 13-column table (Parquet)."""
    return _written(spark, TripSources(spark, source_dir).curated_green, "curated-green", target)


def curate_yellow(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Both yellow-taxi layouts -> one de-duplicated, zone-enriched 13-column table (Parquet)."""
    return _written(spark, TripSources(spark, source_dir).curated_yellow, "curated-yellow", target)


def save_curated(spark: SparkSession, source_dir: str, target: str | None = None) -> str:
    """Write the three curated tables and the zone shapes to one folder, unless they are there.

    Every report can then take that folder in place of the raw one, and gives the same rows.
    """
    src = TripSources(spark, source_dir)
    target = target or fresh_dir(spark, "curated")
    frames = {CURATED_FHV: "curated_fhv", CURATED_GREEN: "curated_green", CURATED_YELLOW: "curated_yellow", ZONE_SHAPES: "zone_shapes"}
    for name, frame in frames.items():
        if not has_table(spark, target, name):
            # What a stopped run left unfinished has no files yet and is replaced.
            write_curated(getattr(src, frame), table_path(target, name), mode="overwrite")
    return target


def read_merged(spark: SparkSession, path: str) -> DataFrame:
    """Read a day-partitioned pickup table; the schema keeps ``month=01`` as text, not 1."""
    return spark.read.schema(MERGED_SCHEMA).parquet(path).select(*MERGED_COLUMNS)


def merge_pickups(spark: SparkSession, source_dir: str, target: str | None = None, mode: str = "append") -> DataFrame:
    """Merge the curated tables into 2015-2020 pickups, appended to day partitions.

    Returns the target's content after the write.
    """
    target = target or fresh_dir(spark, "merged")
    write_by_day(TripSources(spark, source_dir).pickups, target, mode=mode)
    return read_merged(spark, target)


def merge_pickups_overwrite(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Rerun-safe merge: replace only the day partitions present in the new input."""
    return merge_pickups(spark, source_dir, target, mode="overwrite")
