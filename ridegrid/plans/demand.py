"""Demand: pickup counts per period, place and category.

``pickups`` is the merged pickup table (``Category, pickup_datetime, pickup_zone, year, month,
day``); ``trips`` are the curated trips tagged with ``Category``. Every aggregation here is a
hash aggregation with a map-side partial step, so a hot zone or day is combined inside each
task before the shuffle and cannot skew it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridegrid.functions.timeparse import bucket_start, in_years, iso_weekday, month_text
from ridegrid.plans.calendar import days_in_range, weekday_days
from ridegrid.plans.curate import CURATED_SQL
from ridegrid.settings import BUCKET_SECONDS, FHV, FIRST_YEAR, LAST_YEAR

def _rows():
    return F.count(F.lit(1))


def trips_in_years(trips: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """Curated trips whose pickup lies in the analysis years."""
    return trips.where(in_years("pickup_datetime", first_year, last_year))


def daily_zone_demand(pickups: DataFrame) -> DataFrame:
    """Pickups per Category, calendar day and pickup zone; a NULL zone is its own group."""
    return pickups.groupBy("Category", F.to_date("pickup_datetime").alias("pickup_date"), "pickup_zone").agg(
        _rows().alias("pickups")
    )


DAILY_ZONE_DEMAND_SQL = CURATED_SQL + """
SELECT Category, CAST(pickup_datetime AS DATE) AS pickup_date, pickup_zone, COUNT(*) AS pickups
FROM pickups GROUP BY ALL"""


def daily_demand_by_category(pickups: DataFrame) -> DataFrame:
    """Pickups per Category and calendar day, the basic demand trend."""
    return pickups.groupBy("Category", F.to_date("pickup_datetime").alias("pickup_date")).agg(_rows().alias("pickups"))


DAILY_DEMAND_BY_CATEGORY_SQL = CURATED_SQL + """
SELECT Category, CAST(pickup_datetime AS DATE) AS pickup_date, COUNT(*) AS pickups
FROM pickups GROUP BY ALL"""


def monthly_borough_demand(trips: DataFrame) -> DataFrame:
    """Pickups per Category, month and pickup borough (NULL borough is its own group)."""
    return (
        trips_in_years(trips)
        .groupBy("Category", month_text("pickup_datetime").alias("month"), "pickup_borough")
        .agg(_rows().alias("pickups"))
    )


MONTHLY_BOROUGH_DEMAND_SQL = CURATED_SQL + """
SELECT Category, strftime(pickup_datetime, '%Y-%m') AS month, pickup_borough, COUNT(*) AS pickups
FROM trips
WHERE pickup_datetime >= TIMESTAMP '2015-01-01' AND pickup_datetime < TIMESTAMP '2021-01-01'
GROUP BY ALL"""


def hourly_demand_profile(pickups: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """Pickups per Category, ISO weekday and hour, with the average per calendar date."""
    counts = pickups.groupBy(
        "Category",
        iso_weekday("pickup_datetime").alias("day_of_week"),
        F.hour("pickup_datetime").alias("hour"),
    ).agg(_rows().alias("pickups"))
    days = weekday_days(F.col("day_of_week"), first_year, last_year)
    return counts.select(
        "Category",
        "day_of_week",
        "hour",
        "pickups",
        days.alias("days"),
        (F.col("pickups") / days).alias("avg_per_day"),
    )


HOURLY_DEMAND_PROFILE_SQL = CURATED_SQL + """
, days AS (
  SELECT isodow(d) AS day_of_week, COUNT(*) AS days
  FROM range(DATE '2015-01-01', DATE '2021-01-01', INTERVAL 1 DAY) r(d) GROUP BY 1
)
SELECT p.Category, p.day_of_week, p.hour, p.pickups, d.days, p.pickups / d.days AS avg_per_day
FROM (SELECT Category, isodow(pickup_datetime) AS day_of_week, hour(pickup_datetime) AS hour, COUNT(*) AS pickups
      FROM pickups GROUP BY ALL) p JOIN days d USING (day_of_week)"""


def hourly_zone_demand(trips: DataFrame) -> DataFrame:
    """Pickups per Category, pickup location id and clock hour."""
    return (
        trips_in_years(trips)
        .groupBy("Category", "pulocationid", F.date_trunc("hour", "pickup_datetime").alias("hour_start"))
        .agg(_rows().alias("pickups"))
    )


HOURLY_ZONE_DEMAND_SQL = CURATED_SQL + """
SELECT Category, pulocationid, date_trunc('hour', pickup_datetime) AS hour_start, COUNT(*) AS pickups
FROM trips
WHERE pickup_datetime >= TIMESTAMP '2015-01-01' AND pickup_datetime < TIMESTAMP '2021-01-01'
GROUP BY ALL"""


def zone_demand_10min(trips: DataFrame, seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Pickups per pickup location id and half-open 10-minute bucket; NULL id is a group."""
    counts = (
        trips_in_years(trips)
        .groupBy("pulocationid", bucket_start("pickup_datetime", seconds).alias("bucket_start"))
        .agg(_rows().alias("pickups"))
    )
    return counts.select(
        "pulocationid",
        "bucket_start",
        (F.col("bucket_start") + F.make_interval(secs=F.lit(seconds))).alias("bucket_end"),
        "pickups",
    )


def _bucket_sql(col: str) -> str:
    return f"to_timestamp(floor(epoch({col}) / 600) * 600)::TIMESTAMP"


ZONE_DEMAND_10MIN_SQL = CURATED_SQL + f"""
SELECT pulocationid, bucket_start, bucket_start + INTERVAL 10 MINUTE AS bucket_end, pickups
FROM (SELECT pulocationid, {_bucket_sql('pickup_datetime')} AS bucket_start, COUNT(*) AS pickups
      FROM trips
      WHERE pickup_datetime >= TIMESTAMP '2015-01-01' AND pickup_datetime < TIMESTAMP '2021-01-01'
      GROUP BY ALL)"""


def zone_dropoffs_10min(trips: DataFrame, seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Drop-offs (vehicles freed) per drop-off location id and 10-minute bucket."""
    return (
        trips_in_years(trips)
        .where(F.col("dropoff_datetime").isNotNull())
        .groupBy("dolocationid", bucket_start("dropoff_datetime", seconds).alias("bucket_start"))
        .agg(_rows().alias("dropoffs"))
    )


ZONE_DROPOFFS_10MIN_SQL = CURATED_SQL + f"""
SELECT dolocationid, {_bucket_sql('dropoff_datetime')} AS bucket_start, COUNT(*) AS dropoffs
FROM trips
WHERE pickup_datetime >= TIMESTAMP '2015-01-01' AND pickup_datetime < TIMESTAMP '2021-01-01'
  AND dropoff_datetime IS NOT NULL
GROUP BY ALL"""


def top_pickup_zones(pickups: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest pickup zones per Category and month; ties share a rank and all stay.

    The ranking window sees one row per zone of a month after aggregation, so its partitions
    are bounded by the number of zones, whatever the trip volume.
    """
    counts = (
        pickups.where(F.col("pickup_zone").isNotNull())
        .groupBy("Category", month_text("pickup_datetime").alias("month"), "pickup_zone")
        .agg(_rows().alias("pickups"))
    )
    w = Window.partitionBy("Category", "month").orderBy(F.col("pickups").desc())
    return counts.withColumn("rank", F.rank().over(w).cast("int")).where(F.col("rank") <= k)


TOP_PICKUP_ZONES_SQL = CURATED_SQL + """
SELECT * FROM (
  SELECT Category, month, pickup_zone, pickups,
         CAST(rank() OVER (PARTITION BY Category, month ORDER BY pickups DESC) AS INTEGER) AS rank
  FROM (SELECT Category, strftime(pickup_datetime, '%Y-%m') AS month, pickup_zone, COUNT(*) AS pickups
        FROM pickups WHERE pickup_zone IS NOT NULL GROUP BY ALL)
) WHERE rank <= 10"""


def zone_peak_bucket(demand_10min: DataFrame) -> DataFrame:
    """Each location's busiest 10-minute bucket, the earliest on ties.

    A max over (pickups, -bucket time) is an ordinary aggregate, combined map-side, rather than
    a window that would gather every bucket of a location into one task.
    """
    best = F.max(F.struct(F.col("pickups"), (-F.unix_seconds("bucket_start")).alias("neg")))
    return (
        demand_10min.where(F.col("pulocationid").isNotNull())
        .groupBy("pulocationid")
        .agg(best.alias("best"))
        .select(
            "pulocationid",
            F.timestamp_seconds(-F.col("best.neg")).alias("bucket_start"),
            F.col("best.pickups").alias("pickups"),
        )
    )


ZONE_PEAK_BUCKET_SQL = CURATED_SQL + f"""
, demand AS (
  SELECT pulocationid, {_bucket_sql('pickup_datetime')} AS bucket_start, COUNT(*) AS pickups
  FROM trips
  WHERE pickup_datetime >= TIMESTAMP '2015-01-01' AND pickup_datetime < TIMESTAMP '2021-01-01'
    AND pulocationid IS NOT NULL
  GROUP BY ALL
)
SELECT pulocationid, bucket_start, pickups FROM (
  SELECT *, row_number() OVER (PARTITION BY pulocationid ORDER BY pickups DESC, bucket_start) AS rn FROM demand
) WHERE rn = 1"""


def weekly_rolling_zone_demand(pickups: DataFrame) -> DataFrame:
    """Daily pickups per zone (all categories) with the total of that day and the six before.

    The window runs over daily counts, at most one row per zone and date, and its range frame
    counts calendar days, so missing days count as zero.
    """
    daily = (
        pickups.where(F.col("pickup_zone").isNotNull())
        .groupBy("pickup_zone", F.to_date("pickup_datetime").alias("pickup_date"))
        .agg(_rows().alias("pickups"))
    )
    day_number = F.unix_date("pickup_date")
    w = Window.partitionBy("pickup_zone").orderBy(day_number).rangeBetween(-6, 0)
    return daily.withColumn("pickups_7d", F.sum("pickups").over(w).cast("bigint"))


WEEKLY_ROLLING_ZONE_DEMAND_SQL = CURATED_SQL + """
, daily AS (
  SELECT pickup_zone, CAST(pickup_datetime AS DATE) AS pickup_date, COUNT(*) AS pickups
  FROM pickups WHERE pickup_zone IS NOT NULL GROUP BY ALL
)
SELECT a.pickup_zone, a.pickup_date, a.pickups, CAST(SUM(b.pickups) AS BIGINT) AS pickups_7d
FROM daily a JOIN daily b
  ON a.pickup_zone = b.pickup_zone AND b.pickup_date BETWEEN a.pickup_date - 6 AND a.pickup_date
GROUP BY a.pickup_zone, a.pickup_date, a.pickups"""


def demand_month_over_month(pickups: DataFrame) -> DataFrame:
    """Monthly pickups per Category with the previous calendar month's count and change.

    The window reaches back by month number, so a month without pickups counts 0 instead of
    being skipped over as a row-based lag would do.
    """
    month_no = (F.year("pickup_datetime") * 12 + F.month("pickup_datetime") - 1).alias("month_no")
    by_month = Window.partitionBy("Category").orderBy("month_no")
    joined = pickups.groupBy("Category", month_no).agg(_rows().alias("pickups")).select(
        "*",
        F.sum("pickups").over(by_month.rangeBetween(-1, -1)).alias("_prev"),
        F.min("month_no").over(by_month.rangeBetween(Window.unboundedPreceding, 0)).alias("_first"),
    )
    prev_pickups = F.when(F.col("month_no") == F.col("_first"), F.lit(None).cast("bigint")).otherwise(
        F.coalesce(F.col("_prev"), F.lit(0).cast("bigint"))
    )
    month = F.format_string("%04d-%02d", (F.col("month_no") / 12).cast("int"), (F.col("month_no") % 12 + 1).cast("int"))
    return joined.select(
        "Category",
        month.alias("month"),
        "pickups",
        prev_pickups.alias("prev_pickups"),
        F.try_divide(F.col("pickups") - prev_pickups, F.nullif(prev_pickups, F.lit(0))).alias("change_ratio"),
    )


DEMAND_MONTH_OVER_MONTH_SQL = CURATED_SQL + """
, monthly AS (
  SELECT Category, year(pickup_datetime) * 12 + month(pickup_datetime) - 1 AS month_no, COUNT(*) AS pickups
  FROM pickups GROUP BY ALL
), firsts AS (SELECT Category, MIN(month_no) AS first_no FROM monthly GROUP BY ALL)
SELECT m.Category, printf('%04d-%02d', m.month_no // 12, m.month_no % 12 + 1) AS month, m.pickups,
       CASE WHEN m.month_no = f.first_no THEN NULL ELSE COALESCE(p.pickups, 0) END AS prev_pickups,
       CASE WHEN m.month_no = f.first_no OR COALESCE(p.pickups, 0) = 0 THEN NULL
            ELSE (m.pickups - p.pickups) / p.pickups END AS change_ratio
FROM monthly m JOIN firsts f USING (Category)
LEFT JOIN monthly p ON p.Category = m.Category AND p.month_no = m.month_no - 1"""


def category_share_monthly(trips: DataFrame) -> DataFrame:
    """Share of for-hire trips among all pickups, per month and pickup borough."""
    return (
        trips_in_years(trips)
        .groupBy(month_text("pickup_datetime").alias("month"), "pickup_borough")
        .agg(_rows().alias("trips"), F.count_if(F.col("Category") == FHV).alias("fhv_trips"))
        .withColumn("fhv_share", F.col("fhv_trips") / F.col("trips"))
    )


CATEGORY_SHARE_MONTHLY_SQL = CURATED_SQL + """
SELECT strftime(pickup_datetime, '%Y-%m') AS month, pickup_borough, COUNT(*) AS trips,
       COUNT(*) FILTER (WHERE Category = 'FHV') AS fhv_trips,
       COUNT(*) FILTER (WHERE Category = 'FHV') / COUNT(*) AS fhv_share
FROM trips
WHERE pickup_datetime >= TIMESTAMP '2015-01-01' AND pickup_datetime < TIMESTAMP '2021-01-01'
GROUP BY ALL"""


def borough_od_monthly(trips: DataFrame) -> DataFrame:
    """Monthly trips between known pickup and drop-off boroughs."""
    return (
        trips_in_years(trips)
        .where(F.col("pickup_borough").isNotNull() & F.col("dropoff_borough").isNotNull())
        .groupBy(month_text("pickup_datetime").alias("month"), "pickup_borough", "dropoff_borough")
        .agg(_rows().alias("trips"))
    )


BOROUGH_OD_MONTHLY_SQL = CURATED_SQL + """
SELECT strftime(pickup_datetime, '%Y-%m') AS month, pickup_borough, dropoff_borough, COUNT(*) AS trips
FROM trips
WHERE pickup_datetime >= TIMESTAMP '2015-01-01' AND pickup_datetime < TIMESTAMP '2021-01-01'
  AND pickup_borough IS NOT NULL AND dropoff_borough IS NOT NULL
GROUP BY ALL"""


def od_flows_monthly(trips: DataFrame) -> DataFrame:
    """Monthly trips per (pickup id, drop-off id) with the mean of known distances."""
    return (
        trips_in_years(trips)
        .where(F.col("pulocationid").isNotNull() & F.col("dolocationid").isNotNull())
        .groupBy(month_text("pickup_datetime").alias("month"), "pulocationid", "dolocationid")
        .agg(_rows().alias("trips"), F.avg("trip_distance").alias("mean_distance"))
    )


OD_FLOWS_MONTHLY_SQL = CURATED_SQL + """
SELECT strftime(pickup_datetime, '%Y-%m') AS month, pulocationid, dolocationid, COUNT(*) AS trips,
       AVG(trip_distance) AS mean_distance
FROM trips
WHERE pickup_datetime >= TIMESTAMP '2015-01-01' AND pickup_datetime < TIMESTAMP '2021-01-01'
  AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY ALL"""


def category_gap_monthly(pickups: DataFrame) -> DataFrame:
    """For-hire pickups minus taxi pickups per pickup zone and month."""
    return (
        pickups.groupBy("pickup_zone", month_text("pickup_datetime").alias("month"))
        .agg(
            F.count_if(F.col("Category") == FHV).alias("fhv_pickups"),
            F.count_if(F.col("Category") != FHV).alias("taxi_pickups"),
        )
        .withColumn("gap", F.col("fhv_pickups") - F.col("taxi_pickups"))
    )


CATEGORY_GAP_MONTHLY_SQL = CURATED_SQL + """
SELECT pickup_zone, strftime(pickup_datetime, '%Y-%m') AS month,
       COUNT(*) FILTER (WHERE Category = 'FHV') AS fhv_pickups,
       COUNT(*) FILTER (WHERE Category <> 'FHV') AS taxi_pickups,
       COUNT(*) FILTER (WHERE Category = 'FHV') - COUNT(*) FILTER (WHERE Category <> 'FHV') AS gap
FROM pickups GROUP BY ALL"""


def null_zone_share(pickups: DataFrame) -> DataFrame:
    """Share of merged pickups without a pickup zone, per Category, year and month."""
    return (
        pickups.groupBy("Category", "year", "month")
        .agg(_rows().alias("rows"), F.count_if(F.col("pickup_zone").isNull()).alias("null_zone_rows"))
        .withColumn("null_share", F.col("null_zone_rows") / F.col("rows"))
    )


NULL_ZONE_SHARE_SQL = CURATED_SQL + """
SELECT Category, year, month, COUNT(*) AS rows, COUNT(*) FILTER (WHERE pickup_zone IS NULL) AS null_zone_rows,
       COUNT(*) FILTER (WHERE pickup_zone IS NULL) / COUNT(*) AS null_share
FROM pickups GROUP BY ALL"""


def zone_demand_anomalies(trips: DataFrame, threshold: float = 3.0, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """Location-days whose pickups exceed the location's daily mean by more than 3 std devs.

    Mean and sample standard deviation run over every date of the analysis years, days without
    pickups counting 0. Those zero days are never materialised: the moments come from the sum
    and the sum of squares of the non-empty days and the fixed number of dates.
    """
    n = float(days_in_range(first_year, last_year))
    daily = (
        trips_in_years(trips, first_year, last_year)
        .where(F.col("pulocationid").isNotNull())
        .groupBy("pulocationid", F.to_date("pickup_datetime").alias("pickup_date"))
        .agg(_rows().alias("pickups"))
    )
    moments = daily.groupBy("pulocationid").agg(
        F.sum(F.col("pickups").cast("double")).alias("_s1"),
        F.sum(F.col("pickups").cast("double") * F.col("pickups")).alias("_s2"),
    )
    mean = F.col("_s1") / F.lit(n)
    var = (F.col("_s2") - F.col("_s1") * F.col("_s1") / F.lit(n)) / F.lit(n - 1)
    stats = moments.select(
        "pulocationid",
        mean.alias("mean_daily"),
        F.sqrt(F.greatest(var, F.lit(0.0))).alias("stddev_daily"),
    )
    scored = daily.join(stats, "pulocationid").withColumn(
        "zscore", (F.col("pickups") - F.col("mean_daily")) / F.nullif(F.col("stddev_daily"), F.lit(0.0))
    )
    return scored.where(F.col("zscore") > threshold).select(
        "pulocationid", "pickup_date", "pickups", "mean_daily", "stddev_daily", "zscore"
    )


ZONE_DEMAND_ANOMALIES_SQL = CURATED_SQL + """
, daily AS (
  SELECT pulocationid, CAST(pickup_datetime AS DATE) AS pickup_date, COUNT(*) AS pickups
  FROM trips
  WHERE pickup_datetime >= TIMESTAMP '2015-01-01' AND pickup_datetime < TIMESTAMP '2021-01-01'
    AND pulocationid IS NOT NULL
  GROUP BY ALL
), dense AS (
  SELECT l.pulocationid, CAST(r.d AS DATE) AS pickup_date, COALESCE(daily.pickups, 0) AS pickups
  FROM (SELECT DISTINCT pulocationid FROM daily) l
  CROSS JOIN range(DATE '2015-01-01', DATE '2021-01-01', INTERVAL 1 DAY) r(d)
  LEFT JOIN daily ON daily.pulocationid = l.pulocationid AND daily.pickup_date = CAST(r.d AS DATE)
), stats AS (
  SELECT pulocationid, AVG(pickups) AS mean_daily, STDDEV_SAMP(pickups) AS stddev_daily FROM dense GROUP BY ALL
)
SELECT d.pulocationid, d.pickup_date, d.pickups, s.mean_daily, s.stddev_daily,
       (d.pickups - s.mean_daily) / s.stddev_daily AS zscore
FROM daily d JOIN stats s USING (pulocationid)
WHERE s.stddev_daily > 0 AND (d.pickups - s.mean_daily) / s.stddev_daily > 3"""
