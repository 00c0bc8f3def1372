"""Streaming aggregates: pickups per location and bucket, the gap, daily pickups per category."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.functions.text import file_month
from ridegrid.functions.timeparse import bucket_start, in_years, parse_trip_time
from ridegrid.operators.setops import union_all
from ridegrid.plans.quality import TIME_COLUMNS
from ridegrid.settings import FHV, GREEN, YELLOW
from ridegrid.sources.tables import stream_table

# Pickup and drop-off location-id columns of each raw table (None where it has none).
ID_COLUMNS = {
    "yellow_zone_trips": ("pulocationid", "dolocationid"),
    "yellow_coord_trips": (None, None),
    "green_zone_trips": ("pulocationid", "dolocationid"),
    "green_coord_trips": (None, None),
    "fhv_zone_trips": ("pulocationid", "dolocationid"),
    "fhv_base_trips": ("locationid", None),
}

CATEGORY_OF_PREFIX = {"yellow": YELLOW, "green": GREEN, "fhv": FHV}


def category_of(table: str) -> str:
    return CATEGORY_OF_PREFIX[table.split("_", 1)[0]]


def _id(col: str | None) -> F.Column:
    return F.col(col).cast("bigint") if col else F.lit(None).cast("bigint")


def table_trips(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """One raw table as a stream of parsed, in-range pickups.

    Columns: ``Category, pulocationid, dolocationid, pickup_time, dropoff_time``. Rows whose
    pickup does not parse or lies outside the analysis years are dropped here, before any
    watermark.
    """
    times = TIME_COLUMNS[name]
    pu, do = ID_COLUMNS[name]
    s = stream_table(spark, root, name, max_files_per_trigger=max_files_per_trigger)
    return s.select(
        F.lit(category_of(name)).alias("Category"),
        _id(pu).alias("pulocationid"),
        _id(do).alias("dolocationid"),
        parse_trip_time(times[0]).alias("pickup_time"),
        (parse_trip_time(times[1]) if len(times) > 1 else F.lit(None).cast("timestamp")).alias("dropoff_time"),
    ).where(in_years("pickup_time"))


def trip_stream(
    spark: SparkSession,
    root: str,
    tables: Iterable[str],
    lateness: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Pickups of several tables as one stream, each table with its own watermark.

    Spark keeps the smallest of the tables' watermarks, so a row is treated as late only when
    it is behind every table's progress, never because another table runs ahead in time.
    """
    parts = [table_trips(spark, root, n, max_files_per_trigger).withWatermark("pickup_time", lateness) for n in tables]
    return union_all(*parts)


def gap_event_stream(
    spark: SparkSession,
    root: str,
    tables: Iterable[str],
    lateness: str | None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Pickup and drop-off events (``locationid, event_time, p, d``) of trips with both ids and times.

    With a ``lateness``, only events in the analysis years, each table with its own watermark.
    Without one, only the drop-offs outside those years: a far-future drop-off would move a
    watermark past all later trips, so these few events are counted without any.
    """
    parts = []
    for name in tables:
        trips = table_trips(spark, root, name, max_files_per_trigger)
        usable = trips.where(F.col("dropoff_time").isNotNull() & F.col("pulocationid").isNotNull() & F.col("dolocationid").isNotNull())
        events = usable.select(
            F.inline(
                F.array(
                    F.struct(F.col("pulocationid").alias("locationid"), F.col("pickup_time").alias("event_time"), F.lit(1).alias("p"), F.lit(0).alias("d")),
                    F.struct(F.col("dolocationid").alias("locationid"), F.col("dropoff_time").alias("event_time"), F.lit(0).alias("p"), F.lit(1).alias("d")),
                )
            )
        )
        if lateness:
            parts.append(events.where(in_years("event_time")).withWatermark("event_time", lateness))
        else:
            parts.append(events.where(~in_years("event_time")))
    return union_all(*parts)


def monthly_arrivals(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Counting pickups of one raw table as a stream, with the first second of their file's month."""
    stream = stream_table(spark, root, name, max_files_per_trigger=max_files_per_trigger)
    return stream.select(
        _id(ID_COLUMNS[name][0]).alias("pulocationid"),
        parse_trip_time(TIME_COLUMNS[name][0]).alias("pickup_time"),
        F.to_timestamp(F.concat(file_month("src_file"), F.lit("-01 00:00:00"))).alias("month_start"),
    ).where(in_years("pickup_time"))


def arrival_counts(batch: DataFrame, lateness: str = "30 minutes") -> DataFrame:
    """Pickups in time and late ones per location and bucket; without a file month none is late."""
    late = F.coalesce(F.col("pickup_time") < F.col("month_start") - F.expr(f"INTERVAL {lateness}"), F.lit(False))
    return batch.groupBy("pulocationid", bucket_start("pickup_time").alias("bucket_start")).agg(
        F.count_if(~late).alias("pickups"), F.count_if(late).alias("late")
    )


def zone_demand(trips: DataFrame, width: str = "10 minutes") -> DataFrame:
    """Pickups per location id and tumbling bucket, kept up to date (NULL id is a group)."""
    counts = trips.groupBy(F.window("pickup_time", width).alias("w"), "pulocationid").agg(F.count(F.lit(1)).alias("pickups"))
    return counts.select("pulocationid", F.col("w.start").alias("bucket_start"), F.col("w.end").alias("bucket_end"), "pickups")


def zone_gap(events: DataFrame, width: str = "10 minutes") -> DataFrame:
    """Pickups, drop-offs and gap per location and bucket."""
    agg = events.groupBy(F.window("event_time", width).alias("w"), "locationid").agg(
        F.sum("p").cast("bigint").alias("pickups"), F.sum("d").cast("bigint").alias("dropoffs")
    )
    return agg.select(
        "locationid", F.col("w.start").alias("bucket_start"), "pickups", "dropoffs", (F.col("pickups") - F.col("dropoffs")).alias("gap")
    )


def category_daily(trips: DataFrame) -> DataFrame:
    """Pickups per Category and calendar day, kept up to date."""
    agg = trips.groupBy(F.window("pickup_time", "1 day").alias("w"), "Category").agg(F.count(F.lit(1)).alias("pickups"))
    return agg.select("Category", F.to_date(F.col("w.start")).alias("pickup_date"), "pickups")


def _raw_events_sql(tables, with_dropoff: bool) -> str:
    from ridegrid.plans.curate import trip_time_sql

    parts = []
    for name in tables:
        times = TIME_COLUMNS[name]
        pu, do = ID_COLUMNS[name]
        pick = trip_time_sql(times[0])
        drop = trip_time_sql(times[1]) if len(times) > 1 else "CAST(NULL AS TIMESTAMP)"
        parts.append(
            f"SELECT '{category_of(name)}' AS Category, {pu or 'CAST(NULL AS BIGINT)'} AS pulocationid, "
            f"{do or 'CAST(NULL AS BIGINT)'} AS dolocationid, {pick} AS pickup_time, {drop} AS dropoff_time FROM {name}"
        )
    return (
        "WITH raw AS (\n" + "\nUNION ALL\n".join(parts) + "\n), trips AS (SELECT * FROM raw "
        "WHERE pickup_time >= TIMESTAMP '2015-01-01' AND pickup_time < TIMESTAMP '2021-01-01')"
    )


_ALL_RAW = ("yellow_zone_trips", "yellow_coord_trips", "green_zone_trips", "green_coord_trips", "fhv_zone_trips", "fhv_base_trips")

# Reference SQL (DuckDB): the final results once every raw row has been streamed in one batch.
STREAM_ZONE_DEMAND_SQL = _raw_events_sql(_ALL_RAW, False) + """
SELECT pulocationid, b AS bucket_start, b + INTERVAL 10 MINUTE AS bucket_end, COUNT(*) AS pickups
FROM (SELECT pulocationid, to_timestamp(floor(epoch(pickup_time) / 600) * 600)::TIMESTAMP AS b FROM trips) GROUP BY ALL"""

STREAM_ZONE_GAP_SQL = _raw_events_sql(("yellow_zone_trips", "green_zone_trips", "fhv_zone_trips"), True) + """
, events AS (
  SELECT pulocationid AS locationid, pickup_time AS t, 1 AS p, 0 AS d FROM trips
  WHERE dropoff_time IS NOT NULL AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
  UNION ALL
  SELECT dolocationid, dropoff_time, 0, 1 FROM trips
  WHERE dropoff_time IS NOT NULL AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
)
SELECT locationid, to_timestamp(floor(epoch(t) / 600) * 600)::TIMESTAMP AS bucket_start,
       SUM(p)::BIGINT AS pickups, SUM(d)::BIGINT AS dropoffs, (SUM(p) - SUM(d))::BIGINT AS gap
FROM events GROUP BY ALL"""

STREAM_CATEGORY_DAILY_SQL = _raw_events_sql(_ALL_RAW, False) + """
SELECT Category, CAST(pickup_time AS DATE) AS pickup_date, COUNT(*) AS pickups FROM trips GROUP BY ALL"""

STREAM_GAP_ALERTS_SQL = STREAM_ZONE_GAP_SQL.partition("\nSELECT locationid")[0] + """
, daily AS (
  SELECT locationid, CAST(t AS DATE) AS day, SUM(p) - SUM(d) AS gap FROM events GROUP BY ALL HAVING SUM(p) - SUM(d) >= 1
), runs AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY locationid ORDER BY day) AS INTEGER) AS run FROM daily
)
SELECT locationid, MIN(day) AS first_day, MAX(day) AS last_day, COUNT(*) AS days, SUM(gap)::BIGINT AS vehicles
FROM runs GROUP BY locationid, run HAVING COUNT(*) >= 3"""
