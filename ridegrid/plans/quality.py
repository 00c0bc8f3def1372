"""Data-quality reports over the raw trip tables and the curation steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegrid.functions.text import file_month
from ridegrid.functions.timeparse import in_years, month_text, parse_trip_time
from ridegrid.operators.setops import union_all
from ridegrid.operators.sizing import broadcast_if_small
from ridegrid.plans.curate import trip_time_sql
from ridegrid.sources.tables import QUARANTINED

# The date-time text columns of each raw table; the first is the pickup.
TIME_COLUMNS = {
    "yellow_zone_trips": ("tpep_pickup_datetime", "tpep_dropoff_datetime"),
    "yellow_coord_trips": ("tpep_pickup_datetime", "tpep_dropoff_datetime"),
    "green_zone_trips": ("lpep_pickup_datetime", "lpep_dropoff_datetime"),
    "green_coord_trips": ("lpep_pickup_datetime", "lpep_dropoff_datetime"),
    "fhv_zone_trips": ("pickup_datetime", "dropoff_datetime"),
    "fhv_base_trips": ("pickup_date",),
}

# Location-id columns of the zone-id tables and the trip end each one names.
ID_COLUMNS = (
    ("fhv_base_trips", "pickup", "locationid"),
    ("fhv_zone_trips", "pickup", "pulocationid"),
    ("fhv_zone_trips", "dropoff", "dolocationid"),
    ("green_zone_trips", "pickup", "pulocationid"),
    ("green_zone_trips", "dropoff", "dolocationid"),
    ("yellow_zone_trips", "pickup", "pulocationid"),
    ("yellow_zone_trips", "dropoff", "dolocationid"),
)


def pickup_column(table: str) -> str:
    return TIME_COLUMNS[table][0]


def pickup_problem(text: Column) -> Column:
    """Why a pickup text cannot be used, or NULL when it parses to a time in the analysis years."""
    parsed = parse_trip_time(text)
    return (
        F.when(text.isNull(), F.lit("null_pickup"))
        .when(parsed.isNull(), F.lit("unparsed_pickup"))
        .when(~in_years(parsed), F.lit("out_of_range"))
    )


def time_quality(df: DataFrame, table: str, columns: tuple[str, ...]) -> DataFrame:
    """Counts of missing, unparsed, parsed and out-of-range values of each time column, one scan."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(columns):
        parsed = parse_trip_time(c)
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"n{i}"),
            F.count_if(F.col(c).isNotNull() & parsed.isNull()).alias(f"u{i}"),
            F.count_if(parsed.isNotNull()).alias(f"p{i}"),
            F.count_if(parsed.isNotNull() & ~in_years(parsed)).alias(f"o{i}"),
        ]
    rows = F.array(
        *[
            F.struct(
                F.lit(table).alias("raw_table"),
                F.lit(c).alias("column_name"),
                F.col("rows"),
                F.col(f"n{i}").alias("null_text"),
                F.col(f"u{i}").alias("unparsed"),
                F.col(f"p{i}").alias("parsed"),
                F.col(f"o{i}").alias("out_of_range"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return df.agg(*aggs).select(F.inline(rows))


def trip_time_quality(tables: dict[str, DataFrame]) -> DataFrame:
    return union_all(*[time_quality(df, name, TIME_COLUMNS[name]) for name, df in tables.items()])


def _quality_sql() -> str:
    parts = []
    for table, cols in TIME_COLUMNS.items():
        for c in cols:
            p = trip_time_sql(c)
            parts.append(
                f"SELECT '{table}' AS raw_table, '{c}' AS column_name, COUNT(*) AS rows, "
                f"COUNT(*) FILTER (WHERE {c} IS NULL) AS null_text, "
                f"COUNT(*) FILTER (WHERE {c} IS NOT NULL AND ({p}) IS NULL) AS unparsed, "
                f"COUNT(*) FILTER (WHERE ({p}) IS NOT NULL) AS parsed, "
                f"COUNT(*) FILTER (WHERE ({p}) IS NOT NULL AND (({p}) < TIMESTAMP '2015-01-01' OR ({p}) >= TIMESTAMP '2021-01-01')) AS out_of_range "
                f"FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


TRIP_TIME_QUALITY_SQL = _quality_sql()


def mark_by_pickup(df: DataFrame, table: str) -> DataFrame:
    """All rows of one raw table with ``reason`` (NULL if accepted) and ``quarantined``."""
    return df.withColumn("reason", pickup_problem(F.col(pickup_column(table)))).withColumn(QUARANTINED, F.col("reason").isNotNull())


def quarantine_summary(quarantined: DataFrame, table: str) -> DataFrame:
    return quarantined.select(
        F.lit(table).alias("raw_table"), "src_file", F.col(pickup_column(table)).alias("pickup_text"), "reason"
    )


def quarantine_bad_trips(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per raw row whose pickup is missing, unparsed or out of range, repeats kept."""
    return union_all(*[quarantine_summary(mark_by_pickup(df, name).where(QUARANTINED), name) for name, df in tables.items()])


def _quarantine_sql() -> str:
    parts = []
    for table, cols in TIME_COLUMNS.items():
        c = cols[0]
        p = trip_time_sql(c)
        parts.append(
            f"SELECT '{table}' AS raw_table, src_file, {c} AS pickup_text, CASE WHEN {c} IS NULL THEN 'null_pickup' "
            f"WHEN ({p}) IS NULL THEN 'unparsed_pickup' "
            f"WHEN ({p}) < TIMESTAMP '2015-01-01' OR ({p}) >= TIMESTAMP '2021-01-01' THEN 'out_of_range' END AS reason FROM {table}"
        )
    return "SELECT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n) WHERE reason IS NOT NULL"


QUARANTINE_BAD_TRIPS_SQL = _quarantine_sql()


def unknown_zone_ids(tables: dict[str, DataFrame], shapes: DataFrame) -> DataFrame:
    """Raw rows per table, trip end and location id that is NULL or not a zone shape's id.

    Ids are counted first (a partial aggregation per task), so the anti-join against the known
    ids sees one row per distinct id instead of one per trip.
    """
    known = broadcast_if_small(shapes.select("locationid").distinct())
    parts = []
    for table, role, column in ID_COLUMNS:
        counts = tables[table].groupBy(F.col(column).alias("locationid")).agg(F.count(F.lit(1)).alias("rows"))
        unknown = counts.join(known, "locationid", "left_anti")
        parts.append(unknown.select(F.lit(table).alias("raw_table"), F.lit(role).alias("role"), "locationid", "rows"))
    return union_all(*parts)


UNKNOWN_ZONE_IDS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS raw_table, '{r}' AS role, {c} AS locationid, COUNT(*) AS rows FROM {t} "
    f"WHERE {c} IS NULL OR {c} NOT IN (SELECT locationid FROM zone_shapes) GROUP BY ALL"
    for t, r, c in ID_COLUMNS
)


def late_file_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per table and file month whose pickup falls in, before or after that month."""
    parts = []
    for name, df in tables.items():
        pick = month_text(parse_trip_time(pickup_column(name)))
        fm = file_month("src_file")
        parts.append(
            df.groupBy(F.lit(name).alias("raw_table"), fm.alias("file_month")).agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(pick == fm).alias("same_month"),
                F.count_if(pick < fm).alias("earlier"),
                F.count_if(pick > fm).alias("later"),
                F.count_if(pick.isNull()).alias("unparsed"),
            )
        )
    return union_all(*parts)


def _late_sql() -> str:
    parts = []
    for table, cols in TIME_COLUMNS.items():
        pm = f"strftime({trip_time_sql(cols[0])}, '%Y-%m')"
        fm = r"NULLIF(regexp_extract(src_file, '([a-z]+)_tripdata_(\d{4}-\d{2})\.csv$', 2), '')"
        parts.append(
            f"SELECT '{table}' AS raw_table, {fm} AS file_month, COUNT(*) AS rows, "
            f"COUNT(*) FILTER (WHERE {pm} = {fm}) AS same_month, COUNT(*) FILTER (WHERE {pm} < {fm}) AS earlier, "
            f"COUNT(*) FILTER (WHERE {pm} > {fm}) AS later, COUNT(*) FILTER (WHERE {pm} IS NULL) AS unparsed "
            f"FROM {table} GROUP BY ALL"
        )
    return "\nUNION ALL\n".join(parts)


LATE_FILE_ROWS_SQL = _late_sql()


def file_row_counts(files: DataFrame, manifest: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Raw rows and unparseable pickups per listed monthly file, with its schema version.

    Trip rows are counted per file before meeting the listing, so the join sees one row per file.
    """
    per_file = union_all(
        *[
            df.select(F.col("src_file").alias("path"), parse_trip_time(pickup_column(name)).isNull().alias("_bad"))
            for name, df in tables.items()
        ]
    ).groupBy("path").agg(F.count(F.lit(1)).alias("raw_rows"), F.count_if("_bad").alias("bad_pickups"))
    versions = manifest.select("path", "schema_version")
    return (
        files.select("path", "feed", "file_month")
        .join(versions, "path", "left")
        .join(per_file, "path", "left")
        .select(
            "path",
            "feed",
            "file_month",
            "schema_version",
            F.coalesce("raw_rows", F.lit(0).cast("bigint")).alias("raw_rows"),
            F.coalesce("bad_pickups", F.lit(0).cast("bigint")).alias("bad_pickups"),
        )
    )
