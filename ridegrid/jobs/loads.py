"""Keep saved curated and merged tables current as monthly raw files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.functions.text import file_month
from ridegrid.functions.timeparse import date_parts, in_years, month_text
from ridegrid.jobs.common import TripSources
from ridegrid.operators.conform import COORDINATE_COLUMNS, TRIP_COLUMNS, conform
from ridegrid.operators.setops import union_all
from ridegrid.plans import curate as plans
from ridegrid.session import fresh_dir
from ridegrid.settings import FHV, GREEN, YELLOW
from ridegrid.sources.sinks import DAY_PARTITIONS
from ridegrid.sources.tables import has_table, table_path

SOURCES = {FHV: plans.FHV_SOURCES, GREEN: plans.GREEN_SOURCES, YELLOW: plans.YELLOW_SOURCES}
LOG = "load_log"
LOG_SCHEMA = "Category string, file_month string, raw_rows bigint, curated_rows bigint, merged_rows bigint"
UPKEEP_LOG = "upkeep_log"
CURATED, MERGED = "curated", "merged"
SCHEMAS = {
    CURATED: (
        "Category string, pickup_datetime timestamp, dropoff_datetime timestamp, pulocationid bigint, dolocationid bigint, "
        "pickup_longitude double, pickup_latitude double, pickup_zone string, pickup_borough string, dropoff_longitude double, "
        "dropoff_latitude double, dropoff_zone string, dropoff_borough string, trip_distance double, file_month string, pickup_month string"
    ),
    MERGED: "Category string, pickup_datetime timestamp, pickup_zone string, year string, month string, day string",
}


def finished(spark: SparkSession, log: str) -> int:
    """How many numbered entries a log has; an entry counts once it is completely written."""
    number = 0
    while has_table(spark, log, str(number)):
        number += 1
    return number


def saved_folders(spark: SparkSession, target: str, table: str) -> list[str]:
    """The folders that make up a saved table: its latest compacted version, then the loads since."""
    compactions, first, folders = finished(spark, f"{target}/{UPKEEP_LOG}"), 0, []
    if compactions:
        latest = spark.read.parquet(table_path(f"{target}/{UPKEEP_LOG}", str(compactions - 1))).first()
        first, folders = latest["loads"], [f"{target}/{table}/{latest['version']}"]
    return folders + [f"{target}/{table}/load={i}" for i in range(first, finished(spark, f"{target}/{LOG}"))]


def _waiting_files(src: TripSources, loaded: set[str]) -> dict[str, list[tuple[str, str]]]:
    """The file months that are not loaded yet, in order, each with its tables and source files."""
    files = [src.table(table).select("src_file").distinct().withColumn("of", F.lit(table)) for sources in SOURCES.values() for table, _ in sources]
    months: dict[str, list[tuple[str, str]]] = {}
    for table, name, month in union_all(*files).select("of", "src_file", file_month("src_file").alias("m")).where("m is not null").orderBy("m").collect():
        if month not in loaded:
            months.setdefault(month, []).append((table, name))
    return months


def _rows_of_months(src: TripSources, months: dict[str, list[tuple[str, str]]]) -> DataFrame:
    """Conformed raw trips of the given file months, with ``Category`` and ``file_month``."""
    parts = []
    for category, sources in SOURCES.items():
        for table, layout in sources:
            # Names, unlike the months in them, let a read skip the parts of a table that hold other files.
            names = {name: month for month, files in months.items() for of, name in files if of == table}
            if not names:
                continue
            # Looking the month up is much cheaper than taking it from the name in every row.
            month_of = F.create_map(*[F.lit(text) for pair in names.items() for text in pair])
            rows = src.table(table).where(F.col("src_file").isin(list(names))).withColumn("file_month", month_of[F.col("src_file")])
            parts.append(conform(rows, layout, "file_month").withColumn("Category", F.lit(category)))
    return union_all(*parts)


def _as_conformed(saved: DataFrame) -> DataFrame:
    """Saved curated trips as the conformed trips they came from: an end with a location id had no coordinates."""
    ids = {"pickup": "pulocationid", "dropoff": "dolocationid"}
    recorded = {c: F.when(F.col(ids[c.split("_")[0]]).isNull(), F.col(c)) for c in COORDINATE_COLUMNS}
    return saved.select("Category", *[recorded.get(c, F.col(c)).alias(c) for c in TRIP_COLUMNS])


def _load(src: TripSources, months: dict[str, list[tuple[str, str]]], number: int, target: str) -> None:
    """Curate one load and add it to the saved tables.

    Each load has folders of its own, which a repeated attempt replaces, and counts only once its
    log is written.
    """
    spark = src.spark
    raw = _rows_of_months(src, months)
    # One pass tells both what the log needs and which pickup months arrive; it leaves a few rows per month.
    arrived = raw.groupBy("Category", "file_month", month_text("pickup_datetime").alias("pickup_month")).agg(F.count("*").alias("n")).cache()
    trips = raw
    if number:
        # Equal rows have equal pickups, so only the saved months that this load touches are read.
        pickups = [r[0] for r in arrived.select("pickup_month").distinct().collect()]
        touched = F.col("pickup_month").isin([m for m in pickups if m]) | (F.col("pickup_month").isNull() & F.lit(None in pickups))
        saved = union_all(*[spark.read.schema(SCHEMAS[CURATED]).parquet(folder) for folder in saved_folders(spark, target, CURATED)]).where(touched)
        trips = raw.unionByName(_as_conformed(saved).withColumn("file_month", F.lit("")))
    # For-hire trips have no distance, so the column is NULL there and all categories fit one table.
    # Saved trips carry an empty month, which comes before all others: what is left is new.
    firsts = trips.groupBy("Category", *TRIP_COLUMNS).agg(F.min("file_month").alias("file_month")).where("file_month != ''")
    firsts = firsts.withColumn("pickup_month", month_text("pickup_datetime"))
    if src.zones_broadcastable:
        # Zones make rows several times wider, so rows are dealt out by month before they get them.
        firsts = firsts.hint("rebalance", "pickup_month")
    new = plans.with_zones(firsts, src.zone_table, True, src.zones_broadcastable, "Category", "file_month", "pickup_month")
    if not src.zones_broadcastable:
        new = new.hint("rebalance", "pickup_month")
    new.write.mode("overwrite").partitionBy("pickup_month").parquet(f"{target}/curated/load={number}")
    new = spark.read.schema(new.schema).parquet(f"{target}/curated/load={number}")

    merged = new.where(in_years("pickup_datetime")).select("Category", "pickup_datetime", "pickup_zone", *date_parts("pickup_datetime"))
    merged.repartition(*DAY_PARTITIONS).write.mode("overwrite").partitionBy(*DAY_PARTITIONS).parquet(f"{target}/merged/load={number}")

    counts = new.groupBy("Category", "file_month").agg(F.count("*").alias("curated_rows"), F.count_if(in_years("pickup_datetime")).alias("merged_rows"))
    log = arrived.groupBy("Category", "file_month").agg(F.sum("n").alias("raw_rows")).join(counts, ["Category", "file_month"], "left")
    log = log.select("Category", "file_month", "raw_rows", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("curated_rows", "merged_rows")])
    log.write.mode("overwrite").parquet(f"{target}/{LOG}/{number}.parquet")
    arrived.unpersist()


def load_monthly_files(spark: SparkSession, source_dir: str, target: str | None = None, months_per_load: int = 36) -> DataFrame:
    """Load the file months that are not in the saved tables yet, in order; returns the load log.

    ``target`` holds the curated table by pickup month (``curated``), the merged pickups by day (``merged``) and
    the log. Months already in the log are skipped, and earlier months are never curated again:
    new rows are compared with the saved ones.
    """
    src = TripSources(spark, source_dir)
    target = target or fresh_dir(spark, "monthly-loads")
    number = finished(spark, f"{target}/{LOG}")
    logs = [table_path(f"{target}/{LOG}", str(i)) for i in range(number)]
    loaded = {r[0] for r in spark.read.parquet(*logs).select("file_month").distinct().collect()} if logs else set()
    files = _waiting_files(src, loaded)
    waiting = list(files)
    for start in range(0, len(waiting), months_per_load):
        _load(src, {month: files[month] for month in waiting[start : start + months_per_load]}, number, target)
        logs.append(table_path(f"{target}/{LOG}", str(number)))
        number += 1
    return spark.read.schema(LOG_SCHEMA).parquet(*logs) if logs else spark.createDataFrame([], LOG_SCHEMA)
