"""Streaming jobs. Each runs its stream over everything available, then returns the result.

Progress is checkpointed under the job's folder; running the job again with the same
``work_dir`` resumes from the checkpoint without repeating or skipping input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.jobs import curation
from ridegrid.operators.setops import union_all
from ridegrid.plans.quality import mark_by_pickup, quarantine_summary
from ridegrid.session import fresh_dir, prepare
from ridegrid.settings import FHV, GREEN, YELLOW
from ridegrid.sources.tables import CURATED_FHV, CURATED_GREEN, CURATED_YELLOW, QUARANTINED, RAW_TRIP_TABLES, read_table, stream_table, table_path
from ridegrid.streaming import live
from ridegrid.streaming.alerts import gap_alerts
from ridegrid.streaming.merge import start_incremental_merge
from ridegrid.streaming.sinks import batch_writer, latest_rows
from ridegrid.streaming.validate import route_batch

ZONE_ID_TABLES = ("yellow_zone_trips", "green_zone_trips", "fhv_zone_trips")


def _run_update_stream(df: DataFrame, work_dir: str, max_files: int | None = None) -> None:
    query = (
        df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .foreachBatch(batch_writer(f"{work_dir}/updates"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_zone_demand(spark: SparkSession, source_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Live pickups per location and 10-minute bucket from the six raw tables."""
    prepare(spark)
    work_dir = work_dir or fresh_dir(spark, "stream-zone-demand")
    trips = live.trip_stream(spark, source_dir, RAW_TRIP_TABLES, "30 minutes", max_files_per_trigger)
    _run_update_stream(live.zone_demand(trips), work_dir)
    return latest_rows(spark, f"{work_dir}/updates", ["pulocationid", "bucket_start"], ["bucket_end", "pickups"]).select(
        "pulocationid", "bucket_start", "bucket_end", "pickups"
    )


def stream_zone_gap(spark: SparkSession, source_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Live gap per location and 10-minute bucket from the zone-id tables."""
    prepare(spark)
    work_dir = work_dir or fresh_dir(spark, "stream-zone-gap")
    parts = []
    for name, lateness in (("live", "30 minutes"), ("out-of-range", None)):
        events = live.gap_event_stream(spark, source_dir, ZONE_ID_TABLES, lateness, max_files_per_trigger)
        _run_update_stream(live.zone_gap(events), f"{work_dir}/{name}")
        parts.append(latest_rows(spark, f"{work_dir}/{name}/updates", ["locationid", "bucket_start"], ["pickups", "dropoffs", "gap"]))
    return union_all(*parts)


def stream_gap_alerts(
    spark: SparkSession, source_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None, least_days: int = 3, least_gap: int = 1
) -> DataFrame:
    """One alert per location and run of days on each of which it lost vehicles.

    Drop-offs outside the analysis years cannot add to an episode, so only events within them are followed.
    """
    prepare(spark)
    work_dir = work_dir or fresh_dir(spark, "stream-gap-alerts")
    events = live.gap_event_stream(spark, source_dir, ZONE_ID_TABLES, "30 minutes", max_files_per_trigger)
    _run_update_stream(gap_alerts(events, least_days, least_gap), work_dir)
    return latest_rows(spark, f"{work_dir}/updates", ["locationid", "first_day"], ["last_day", "days", "vehicles"]).where("days > 0")


def stream_zone_demand_batches(spark: SparkSession, source_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Pickups and late rows per raw table, location and 10-minute bucket, from monthly batches.

    A row is late if its pickup lies more than 30 minutes before its own file's month; no other
    table or row has a say. Each micro-batch adds its counts in a folder of its own, which a
    replay replaces, so the view is their sum and no state is kept between batches.
    """
    prepare(spark)
    work_dir = work_dir or fresh_dir(spark, "stream-demand-batches")
    parts = []
    for name in RAW_TRIP_TABLES:
        query = (
            live.monthly_arrivals(spark, source_dir, name, max_files_per_trigger)
            .writeStream.option("checkpointLocation", f"{work_dir}/checkpoints/{name}")
            .foreachBatch(batch_writer(f"{work_dir}/counts/{name}", live.arrival_counts))
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        counts = spark.read.parquet(f"{work_dir}/counts/{name}").select(F.lit(name).alias("raw_table"), "pulocationid", "bucket_start", "pickups", "late")
        parts.append(counts)
    keys = ["raw_table", "pulocationid", "bucket_start"]
    return union_all(*parts).groupBy(*keys).agg(F.sum("pickups").alias("pickups"), F.sum("late").alias("late"))


def stream_category_daily(spark: SparkSession, source_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Live daily pickups per category from the six raw tables."""
    prepare(spark)
    work_dir = work_dir or fresh_dir(spark, "stream-category-daily")
    trips = live.trip_stream(spark, source_dir, RAW_TRIP_TABLES, "1 day", max_files_per_trigger)
    _run_update_stream(live.category_daily(trips), work_dir)
    return latest_rows(spark, f"{work_dir}/updates", ["Category", "pickup_date"], ["pickups"])


def stream_validate_trips(spark: SparkSession, source_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Route streamed raw rows with a bad pickup to quarantine and the rest to accepted sinks.

    Returns the quarantined rows (table, file, pickup text, reason), as the batch report does.
    """
    prepare(spark)
    work_dir = work_dir or fresh_dir(spark, "stream-validate")
    queries = []
    for name in RAW_TRIP_TABLES:
        stream = stream_table(spark, source_dir, name, max_files_per_trigger=max_files_per_trigger)
        writer = route_batch(name, f"{work_dir}/validated/{name}.parquet")
        queries.append(
            stream.writeStream.option("checkpointLocation", f"{work_dir}/checkpoints/{name}")
            .foreachBatch(writer)
            .trigger(availableNow=True)
            .start()
        )
    for q in queries:
        q.awaitTermination()
    parts = []
    for name in RAW_TRIP_TABLES:
        # A table without rows leaves no file to take the columns from.
        schema = mark_by_pickup(read_table(spark, source_dir, name), name).schema
        held = spark.read.schema(schema).parquet(f"{work_dir}/validated/{name}.parquet").where(F.col(QUARANTINED).cast("boolean"))
        parts.append(quarantine_summary(held, name))
    return union_all(*parts)


def merge_pickups_incremental(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Merge curated files that were not merged yet; stops and restarts neither repeat nor skip any.

    The curated tables lie in ``<work_dir>/curated`` as folders that only gain files. Where one is
    missing, it is curated from ``source_dir`` first. The stream's target and checkpoint are its
    own, so a rerun with the same ``work_dir`` merges only what was added since.
    """
    prepare(spark)
    work_dir = work_dir or fresh_dir(spark, "merge-incremental")
    tables = {FHV: CURATED_FHV, GREEN: CURATED_GREEN, YELLOW: CURATED_YELLOW}
    curation.save_curated(spark, source_dir, f"{work_dir}/curated")
    curated = {category: table_path(f"{work_dir}/curated", name) for category, name in tables.items()}
    query = start_incremental_merge(spark, curated, f"{work_dir}/merged", f"{work_dir}/checkpoint")
    query.awaitTermination()
    return curation.read_merged(spark, f"{work_dir}/merged")
