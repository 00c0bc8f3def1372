"""The demand gap: pickups minus drop-offs per place and period, the vehicles a zone lacks.

Each gap trip (pickup in the analysis years, both ids and the drop-off time known) becomes two
events with ``inline``: a pickup at its pickup place and time and a drop-off at its drop-off
place and time. All gap tables aggregate those events; they never join trips to trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridegrid.functions.timeparse import bucket_number, bucket_start, bucket_time, iso_weekday
from ridegrid.operators.series import every_bucket
from ridegrid.plans.calendar import weekday_days
from ridegrid.plans.curate import CURATED_SQL
from ridegrid.plans.demand import trips_in_years
from ridegrid.settings import BUCKET_SECONDS


def gap_trips(trips: DataFrame) -> DataFrame:
    return trips_in_years(trips).where(
        F.col("dropoff_datetime").isNotNull() & F.col("pulocationid").isNotNull() & F.col("dolocationid").isNotNull()
    )


def gap_events(trips: DataFrame) -> DataFrame:
    """``locationid, borough, event_time, pickups, dropoffs`` with one pickup and one drop-off per trip."""
    pickup = F.struct(
        F.col("pulocationid").alias("locationid"),
        F.col("pickup_borough").alias("borough"),
        F.col("pickup_datetime").alias("event_time"),
        F.lit(1).alias("pickups"),
        F.lit(0).alias("dropoffs"),
    )
    dropoff = F.struct(
        F.col("dolocationid").alias("locationid"),
        F.col("dropoff_borough").alias("borough"),
        F.col("dropoff_datetime").alias("event_time"),
        F.lit(0).alias("pickups"),
        F.lit(1).alias("dropoffs"),
    )
    return gap_trips(trips).select(F.inline(F.array(pickup, dropoff)))


def _gap_aggs():
    p = F.sum("pickups").cast("bigint")
    d = F.sum("dropoffs").cast("bigint")
    return [p.alias("pickups"), d.alias("dropoffs"), (p - d).alias("gap")]


_GAP_SQL = """
, gap_trips AS (
  SELECT * FROM trips
  WHERE pickup_datetime >= TIMESTAMP '2015-01-01' AND pickup_datetime < TIMESTAMP '2021-01-01'
    AND dropoff_datetime IS NOT NULL AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
), events AS (
  SELECT pulocationid AS locationid, pickup_borough AS borough, pickup_datetime AS event_time, 1 AS pickups, 0 AS dropoffs FROM gap_trips
  UNION ALL
  SELECT dolocationid, dropoff_borough, dropoff_datetime, 0, 1 FROM gap_trips
)"""


def zone_gap_10min(trips: DataFrame, seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Pickups, drop-offs and gap per location id and 10-minute bucket with any event."""
    return gap_events(trips).groupBy("locationid", bucket_start("event_time", seconds).alias("bucket_start")).agg(*_gap_aggs())


ZONE_GAP_10MIN_SQL = CURATED_SQL + _GAP_SQL + """
SELECT locationid, to_timestamp(floor(epoch(event_time) / 600) * 600)::TIMESTAMP AS bucket_start,
       SUM(pickups)::BIGINT AS pickups, SUM(dropoffs)::BIGINT AS dropoffs, (SUM(pickups) - SUM(dropoffs))::BIGINT AS gap
FROM events GROUP BY ALL"""


def zone_gap_sliding_hour(trips: DataFrame, seconds: int = BUCKET_SECONDS, steps: int = 6) -> DataFrame:
    """Gap per location over one-hour windows starting every 10 minutes.

    Events are first counted per 10-minute bucket; each bucket count then feeds the six windows
    that cover it, so the fan-out is over bucket counts rather than over trips.
    """
    buckets = gap_events(trips).groupBy("locationid", bucket_number("event_time", seconds).alias("b")).agg(
        F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs")
    )
    spread = buckets.select(
        "locationid", F.explode(F.sequence(F.lit(0), F.lit(steps - 1))).alias("k"), "b", "pickups", "dropoffs"
    )
    return spread.groupBy("locationid", bucket_time(F.col("b") - F.col("k"), seconds).alias("window_start")).agg(*_gap_aggs())


ZONE_GAP_SLIDING_HOUR_SQL = CURATED_SQL + _GAP_SQL + """
, spread AS (
  SELECT locationid, floor(epoch(event_time) / 600) - k AS w, pickups, dropoffs
  FROM events, range(0, 6) r(k)
)
SELECT locationid, to_timestamp(w * 600)::TIMESTAMP AS window_start,
       SUM(pickups)::BIGINT AS pickups, SUM(dropoffs)::BIGINT AS dropoffs, (SUM(pickups) - SUM(dropoffs))::BIGINT AS gap
FROM spread GROUP BY ALL"""


def daily_zone_gap(trips: DataFrame) -> DataFrame:
    """Gap per location and calendar date, each event dated by its own time."""
    return gap_events(trips).groupBy("locationid", F.to_date("event_time").alias("event_date")).agg(*_gap_aggs())


DAILY_ZONE_GAP_SQL = CURATED_SQL + _GAP_SQL + """
SELECT locationid, CAST(event_time AS DATE) AS event_date,
       SUM(pickups)::BIGINT AS pickups, SUM(dropoffs)::BIGINT AS dropoffs, (SUM(pickups) - SUM(dropoffs))::BIGINT AS gap
FROM events GROUP BY ALL"""


def borough_daily_gap(trips: DataFrame) -> DataFrame:
    """Gap per borough (pickup borough for pickups, drop-off borough for drop-offs) and date."""
    return gap_events(trips).groupBy("borough", F.to_date("event_time").alias("event_date")).agg(*_gap_aggs())


BOROUGH_DAILY_GAP_SQL = CURATED_SQL + _GAP_SQL + """
SELECT borough, CAST(event_time AS DATE) AS event_date,
       SUM(pickups)::BIGINT AS pickups, SUM(dropoffs)::BIGINT AS dropoffs, (SUM(pickups) - SUM(dropoffs))::BIGINT AS gap
FROM events GROUP BY ALL"""


def daily_gap_hotspots(daily_gap: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` locations with the largest gap per date; ties share a rank and all stay."""
    w = Window.partitionBy("event_date").orderBy(F.col("gap").desc())
    return (
        daily_gap.select("event_date", "locationid", "gap", F.rank().over(w).cast("int").alias("rank"))
        .where(F.col("rank") <= k)
    )


DAILY_GAP_HOTSPOTS_SQL = CURATED_SQL + _GAP_SQL + """
, daily AS (
  SELECT locationid, CAST(event_time AS DATE) AS event_date, (SUM(pickups) - SUM(dropoffs))::BIGINT AS gap
  FROM events GROUP BY ALL
)
SELECT * FROM (
  SELECT event_date, locationid, gap, CAST(rank() OVER (PARTITION BY event_date ORDER BY gap DESC) AS INTEGER) AS rank
  FROM daily
) WHERE rank <= 5"""


def weekday_hour_gap_profile(trips: DataFrame) -> DataFrame:
    """Total and per-date average gap per location, ISO weekday and hour of day."""
    agg = gap_events(trips).groupBy(
        "locationid", iso_weekday("event_time").alias("day_of_week"), F.hour("event_time").alias("hour")
    ).agg((F.sum("pickups") - F.sum("dropoffs")).cast("bigint").alias("total_gap"))
    days = weekday_days(F.col("day_of_week"))
    return agg.select("locationid", "day_of_week", "hour", "total_gap", days.alias("days"), (F.col("total_gap") / days).alias("avg_gap"))


WEEKDAY_HOUR_GAP_PROFILE_SQL = CURATED_SQL + _GAP_SQL + """
, days AS (
  SELECT isodow(d) AS day_of_week, COUNT(*) AS days
  FROM range(DATE '2015-01-01', DATE '2021-01-01', INTERVAL 1 DAY) r(d) GROUP BY 1
), agg AS (
  SELECT locationid, isodow(event_time) AS day_of_week, hour(event_time) AS hour,
         (SUM(pickups) - SUM(dropoffs))::BIGINT AS total_gap
  FROM events GROUP BY ALL
)
SELECT a.locationid, a.day_of_week, a.hour, a.total_gap, d.days, a.total_gap / d.days AS avg_gap
FROM agg a JOIN days d USING (day_of_week)"""


def zone_gap_change(gap_10min: DataFrame, seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Each location's gap for every bucket from its first to its last event, and its change.

    Empty buckets have gap 0. Only the sparse buckets with events are shuffled and ordered: a
    window over them finds the previous and next event bucket, and each event row then expands
    locally into itself plus the empty buckets up to the next event, so the dense series is
    generated after the exchange and never moved between tasks.
    """
    sparse = gap_10min.select("locationid", bucket_number("bucket_start", seconds).alias("b"), "gap")
    w = Window.partitionBy("locationid").orderBy("b")
    marked = sparse.select(
        "locationid",
        "b",
        "gap",
        F.lag("b").over(w).alias("prev_b"),
        F.lag("gap").over(w).alias("prev_gap"),
        F.lead("b").over(w).alias("next_b"),
    )
    event_change = (
        F.when(F.col("prev_b").isNull(), F.lit(None).cast("bigint"))
        .when(F.col("prev_b") == F.col("b") - 1, F.col("gap") - F.col("prev_gap"))
        .otherwise(F.col("gap"))
    )
    last = F.coalesce(F.col("next_b") - 1, F.col("b"))
    changes = marked.select("locationid", "b", "gap", event_change.alias("event_change"), last.alias("last"))
    expanded = every_bucket(changes, F.col("b"), F.col("last"), "k")
    k, b = F.col("k"), F.col("b")
    return expanded.select(
        "locationid",
        bucket_time(k, seconds).alias("bucket_start"),
        F.when(k == b, F.col("gap")).otherwise(F.lit(0)).cast("bigint").alias("gap"),
        F.when(k == b, F.col("event_change"))
        .when(k == b + 1, -F.col("gap"))
        .otherwise(F.lit(0))
        .cast("bigint")
        .alias("change"),
    )


def zone_gap_change_window(gap_10min: DataFrame, start: str | None = None, end: str | None = None, seconds: int = BUCKET_SECONDS) -> DataFrame:
    """The rows of :func:`zone_gap_change` between ``start`` (inclusive) and ``end`` where something happens.

    Kept are the buckets with events and those right after one; in all others gap and change are
    0. The window is applied last, so its first bucket is still compared with the one before.
    """
    w = Window.partitionBy("locationid").orderBy("b")
    near = gap_10min.select("locationid", bucket_number("bucket_start", seconds).alias("b"), "gap").select(
        "*",
        F.lag("b").over(w).alias("last_b"),
        F.sum("gap").over(w.rangeBetween(-1, -1)).alias("before"),
        F.lead("b").over(w).alias("next_b"),
    )
    own = F.struct("b", "gap", F.when(F.col("last_b").isNotNull(), F.col("gap") - F.coalesce("before", F.lit(0))).alias("change"))
    after = F.struct((F.col("b") + 1).alias("b"), F.lit(0).cast("bigint").alias("gap"), (-F.col("gap")).alias("change"))
    rows = F.when(F.col("next_b") > F.col("b") + 1, F.array(own, after)).otherwise(F.array(own))
    changes = near.select("locationid", F.inline(rows)).select("locationid", bucket_time("b", seconds).alias("bucket_start"), "gap", "change")
    if start:
        changes = changes.where(F.col("bucket_start") >= F.lit(start).cast("timestamp"))
    if end:
        changes = changes.where(F.col("bucket_start") < F.lit(end).cast("timestamp"))
    return changes


ZONE_GAP_CHANGE_SQL = CURATED_SQL + _GAP_SQL + """
, sparse AS (
  SELECT locationid, floor(epoch(event_time) / 600)::BIGINT AS b, (SUM(pickups) - SUM(dropoffs))::BIGINT AS gap
  FROM events GROUP BY ALL
), spans AS (SELECT locationid, MIN(b) AS lo, MAX(b) AS hi FROM sparse GROUP BY ALL),
dense AS (
  SELECT s.locationid, r.b, COALESCE(sp.gap, 0) AS gap
  FROM spans s, LATERAL (SELECT range AS b FROM range(s.lo, s.hi + 1)) r
  LEFT JOIN sparse sp ON sp.locationid = s.locationid AND sp.b = r.b
)
SELECT locationid, to_timestamp(b * 600)::TIMESTAMP AS bucket_start, gap,
       (gap - lag(gap) OVER (PARTITION BY locationid ORDER BY b))::BIGINT AS change
FROM dense"""

ZONE_GAP_CHANGE_WINDOW_SQL = CURATED_SQL + _GAP_SQL + """
, sparse AS (
  SELECT locationid, floor(epoch(event_time) / 600)::BIGINT AS b, (SUM(pickups) - SUM(dropoffs))::BIGINT AS gap
  FROM events GROUP BY ALL
), spans AS (SELECT locationid, MIN(b) AS lo, MAX(b) AS hi FROM sparse GROUP BY ALL),
near AS (SELECT locationid, b FROM sparse UNION SELECT locationid, b + 1 FROM sparse)
SELECT n.locationid, to_timestamp(n.b * 600)::TIMESTAMP AS bucket_start, COALESCE(s.gap, 0) AS gap,
       CASE WHEN n.b > lo THEN COALESCE(s.gap, 0) - COALESCE(p.gap, 0) END AS change
FROM near n JOIN spans ON spans.locationid = n.locationid AND n.b <= hi
LEFT JOIN sparse s ON s.locationid = n.locationid AND s.b = n.b
LEFT JOIN sparse p ON p.locationid = n.locationid AND p.b = n.b - 1"""
