"""Trip features, outlier rules and the statistics computed from trips without outliers.

``trips`` are curated trips tagged with ``Category`` (see :func:`ridegrid.plans.merge.tagged_trips`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegrid.functions.features import speed_known, speed_mph, travel_seconds
from ridegrid.functions.timeparse import in_years, month_text
from ridegrid.plans.curate import CURATED_COLUMNS, CURATED_SQL
from ridegrid.settings import FIRST_YEAR, LAST_YEAR, MAX_SPEED_MPH, MIN_TRIP_SECONDS

TAGGED_COLUMNS = ("Category", *CURATED_COLUMNS)

# Accuracy of the approximate percentiles: rank error at most 1/1000 of the group's rows.
PERCENTILE_ACCURACY = 1000


def _rows():
    return F.count(F.lit(1))


def with_trip_features(trips: DataFrame) -> DataFrame:
    """Add ``travel_seconds`` and ``speed_mph`` (NULL unless distance known and time > 0)."""
    secs = travel_seconds()
    return trips.withColumn("travel_seconds", secs).withColumn("speed_mph", speed_mph(seconds=F.col("travel_seconds")))


def trip_features(trips: DataFrame) -> DataFrame:
    """Every curated trip with its travel time and speed, repeats kept."""
    return with_trip_features(trips).select(
        "Category",
        "pickup_datetime",
        "dropoff_datetime",
        "pulocationid",
        "dolocationid",
        "trip_distance",
        "travel_seconds",
        "speed_mph",
    )


TRIP_FEATURES_SQL = CURATED_SQL + """
SELECT Category, pickup_datetime, dropoff_datetime, pulocationid, dolocationid, trip_distance,
       CAST(epoch(dropoff_datetime) - epoch(pickup_datetime) AS BIGINT) AS travel_seconds,
       CASE WHEN trip_distance IS NOT NULL AND epoch(dropoff_datetime) - epoch(pickup_datetime) > 0
            THEN trip_distance * 3600 / (epoch(dropoff_datetime) - epoch(pickup_datetime)) END AS speed_mph
FROM trips"""


def outlier_reason(
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
    min_seconds: int = MIN_TRIP_SECONDS,
    max_mph: float = MAX_SPEED_MPH,
) -> Column:
    """The first outlier rule a trip breaks, or ``kept``.

    Exactly ``min_seconds`` is too short; exactly ``max_mph`` is not too fast (compared as
    ``miles * 3600 > max_mph * seconds``, free of rounding). An unknown duration or speed never
    makes an outlier, so trips without a distance can fail only on time.
    """
    secs = travel_seconds()
    return (
        F.when(~in_years("pickup_datetime", first_year, last_year), F.lit("out_of_range"))
        .when(secs.isNotNull() & (secs <= min_seconds), F.lit("too_short"))
        .when(speed_known(seconds=secs) & (F.col("trip_distance") * 3600 > F.lit(max_mph) * secs), F.lit("too_fast"))
        .otherwise(F.lit("kept"))
    )


def drop_outliers(trips: DataFrame, **rules) -> DataFrame:
    """Trips that break no outlier rule, with their columns unchanged; repeats kept."""
    return trips.where(outlier_reason(**rules) == "kept")


def clean_trips(trips: DataFrame) -> DataFrame:
    return drop_outliers(trips).select(*TAGGED_COLUMNS)


_CLEAN_SQL = """
, featured AS (
  SELECT *, CAST(epoch(dropoff_datetime) - epoch(pickup_datetime) AS BIGINT) AS travel_seconds FROM trips
), reasoned AS (
  SELECT *, CASE
      WHEN pickup_datetime IS NULL OR pickup_datetime < TIMESTAMP '2015-01-01' OR pickup_datetime >= TIMESTAMP '2021-01-01' THEN 'out_of_range'
      WHEN travel_seconds IS NOT NULL AND travel_seconds <= 60 THEN 'too_short'
      WHEN trip_distance IS NOT NULL AND travel_seconds > 0 AND trip_distance * 3600 > 50 * travel_seconds THEN 'too_fast'
      ELSE 'kept' END AS reason
  FROM featured
), clean AS (
  SELECT * FROM reasoned WHERE reason = 'kept'
)"""

CLEAN_TRIPS_SQL = CURATED_SQL + _CLEAN_SQL + """
SELECT Category, pickup_datetime, dropoff_datetime, pulocationid, dolocationid, pickup_longitude, pickup_latitude,
       pickup_zone, pickup_borough, dropoff_longitude, dropoff_latitude, dropoff_zone, dropoff_borough, trip_distance
FROM clean"""


def outlier_summary(trips: DataFrame) -> DataFrame:
    """Curated trips per Category and first outlier reason (``kept`` for clean trips)."""
    return trips.groupBy("Category", outlier_reason().alias("reason")).agg(_rows().alias("rows"))


OUTLIER_SUMMARY_SQL = CURATED_SQL + _CLEAN_SQL + """
SELECT Category, reason, COUNT(*) AS rows FROM reasoned GROUP BY ALL"""


def _with_speed(trips: DataFrame) -> DataFrame:
    return with_trip_features(drop_outliers(trips)).where(F.col("speed_mph").isNotNull())


def hourly_speed_by_borough(trips: DataFrame) -> DataFrame:
    """Mean speed of clean trips with a known speed, per pickup borough and hour of day."""
    return (
        _with_speed(trips)
        .groupBy("pickup_borough", F.hour("pickup_datetime").alias("hour"))
        .agg(_rows().alias("trips"), F.avg("speed_mph").alias("avg_speed_mph"))
    )


HOURLY_SPEED_BY_BOROUGH_SQL = CURATED_SQL + _CLEAN_SQL + """
SELECT pickup_borough, CAST(hour(pickup_datetime) AS INTEGER) AS hour, COUNT(*) AS trips,
       AVG(trip_distance * 3600 / travel_seconds) AS avg_speed_mph
FROM clean WHERE trip_distance IS NOT NULL AND travel_seconds > 0 GROUP BY ALL"""


def trip_distance_histogram(trips: DataFrame, cap: int = 30) -> DataFrame:
    """Clean trips per Category and one-mile distance bin; the last bin holds ``cap`` and over."""
    bin_ = F.least(F.floor("trip_distance"), F.lit(cap)).cast("int")
    return (
        drop_outliers(trips)
        .where(F.col("trip_distance").isNotNull())
        .groupBy("Category", bin_.alias("distance_bin"))
        .agg(_rows().alias("trips"))
    )


TRIP_DISTANCE_HISTOGRAM_SQL = CURATED_SQL + _CLEAN_SQL + """
SELECT Category, CAST(least(floor(trip_distance), 30) AS INTEGER) AS distance_bin, COUNT(*) AS trips
FROM clean WHERE trip_distance IS NOT NULL GROUP BY ALL"""


def yearly_trip_summary(trips: DataFrame) -> DataFrame:
    """Clean trips per Category and year with mean distance and mean travel time."""
    return (
        with_trip_features(drop_outliers(trips))
        .groupBy("Category", F.year("pickup_datetime").alias("year"))
        .agg(
            _rows().alias("trips"),
            F.avg("trip_distance").alias("mean_distance"),
            F.avg("travel_seconds").alias("mean_travel_seconds"),
        )
    )


YEARLY_TRIP_SUMMARY_SQL = CURATED_SQL + _CLEAN_SQL + """
SELECT Category, CAST(year(pickup_datetime) AS INTEGER) AS year, COUNT(*) AS trips,
       AVG(trip_distance) AS mean_distance, AVG(travel_seconds) AS mean_travel_seconds
FROM clean GROUP BY ALL"""


def approx_trip_duration_quantiles(trips: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Exact count and approximate 50th, 90th and 99th percentile travel time per Category and month.

    Percentile sketches merge across tasks, so a month's rows are never gathered in one place.
    """
    q = F.percentile_approx("travel_seconds", [0.5, 0.9, 0.99], accuracy)
    return (
        with_trip_features(drop_outliers(trips))
        .where(F.col("travel_seconds").isNotNull())
        .groupBy("Category", month_text("pickup_datetime").alias("month"))
        .agg(_rows().alias("trips"), q.alias("_q"))
        .select(
            "Category",
            "month",
            "trips",
            *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(("p50", "p90", "p99"))],
        )
    )


def approx_median_speed_by_zone(trips: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Exact count and approximate median speed of clean trips per pickup location."""
    return (
        _with_speed(trips)
        .where(F.col("pulocationid").isNotNull())
        .groupBy("pulocationid")
        .agg(
            _rows().alias("trips"),
            F.percentile_approx("speed_mph", 0.5, accuracy).cast("double").alias("median_speed_mph"),
        )
    )


def approx_distinct_od_pairs(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct (pickup id, drop-off id) pairs per month, by HyperLogLog++ sketches."""
    from ridegrid.plans.demand import trips_in_years

    return (
        trips_in_years(trips)
        .where(F.col("pulocationid").isNotNull() & F.col("dolocationid").isNotNull())
        .groupBy(month_text("pickup_datetime").alias("month"))
        .agg(F.approx_count_distinct(F.struct("pulocationid", "dolocationid"), rsd).cast("double").alias("approx_pairs"))
    )


def trip_sample(trips: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A Bernoulli sample of clean trips: each row kept with probability ``fraction``.

    A hash of the seed and the whole row decides, so a seed gives the same sample whatever the
    order and partitioning of the rows, and every stratum is sampled at the same rate.
    """
    parts = 1 << 30
    # Text forms keep NULLs apart from each other's neighbours in the hash.
    row = F.to_json(F.struct(*TAGGED_COLUMNS))
    return clean_trips(trips).where(F.pmod(F.xxhash64(F.lit(seed), row), F.lit(parts)) < int(fraction * parts))
