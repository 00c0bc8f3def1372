"""Monthly source files: schema versions from header runs, the manifest and its reports.

``files`` is a listing with ``path, feed, file_month, header, size_bytes`` (one row per monthly
file; ``header`` NULL for an empty file). Windows here are partitioned by feed and ordered by
month, so each holds at most one row per month of one feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridegrid.functions.text import strip_header
from ridegrid.operators.conform import classify_layout

MANIFEST_COLUMNS = ("feed", "month", "path", "header", "schema_version")

# Months each feed was scanned for, inclusive.
FEED_RANGES = {
    "fhv": ("2015-01", "2020-12"),
    "fhvhv": ("2019-01", "2020-12"),
    "green": ("2013-01", "2020-12"),
    "yellow": ("2009-01", "2020-12"),
}


def _flagged(files: DataFrame) -> DataFrame:
    kept = files.where(F.col("header").isNotNull()).select(
        "feed", F.col("file_month").alias("month"), "path", strip_header("header").alias("header")
    )
    w = Window.partitionBy("feed").orderBy("month", "path")
    prev = F.lag("header").over(w)
    first = F.row_number().over(w) == 1
    opens = first | (prev == F.lit("")) | (F.col("header") != prev)
    return kept.withColumn("_opens", opens)


def assign_schema_versions(files: DataFrame) -> DataFrame:
    """Number each feed's runs of identical stripped headers from 1, in month order.

    A file opens a version if it is the feed's first kept file, if the previous kept file's
    header is empty, or if its header differs from the previous one. Runs, not distinct
    headers, are counted (A, B, A gives 1, 2, 3); a missing month does not end a run; empty
    files are left out.
    """
    w = Window.partitionBy("feed").orderBy("month", "path").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flagged = _flagged(files)
    return flagged.select(
        "feed", "month", "path", "header", F.sum(F.col("_opens").cast("int")).over(w).cast("int").alias("schema_version")
    )


def schema_changes(manifest: DataFrame) -> DataFrame:
    """The opening file, month and header of every version, with its file count and month span."""
    first = F.min(F.struct("month", "path", "header"))
    return manifest.groupBy("feed", "schema_version").agg(
        first.alias("_first"),
        F.count(F.lit(1)).alias("files"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
    ).select(
        "feed",
        "schema_version",
        F.col("_first.month").alias("month"),
        F.col("_first.path").alias("path"),
        F.col("_first.header").alias("header"),
        "files",
        "first_month",
        "last_month",
    )


def version_columns(changes: DataFrame) -> DataFrame:
    """The opening header of each version split on commas: position, raw piece, normalised name."""
    pieces = changes.where(F.col("header") != "").select(
        "feed", "schema_version", F.posexplode(F.split("header", ",", -1)).alias("pos", "raw_name")
    )
    return pieces.select(
        "feed",
        "schema_version",
        (F.col("pos") + 1).cast("int").alias("position"),
        "raw_name",
        F.lower(strip_header("raw_name")).alias("column_name"),
    )


def version_layouts(changes: DataFrame, columns: DataFrame, first_curated_month: str = "2015-01") -> DataFrame:
    """The raw layout of each version by its column names, and whether curation reads it."""
    names = columns.groupBy("feed", "schema_version").agg(F.collect_set("column_name").alias("_names"))
    joined = changes.select("feed", "schema_version", "first_month").join(names, ["feed", "schema_version"], "left")
    layout = F.when(F.col("_names").isNull(), F.lit("other")).otherwise(classify_layout(F.col("_names")))
    return joined.select(
        "feed",
        "schema_version",
        layout.alias("layout"),
        ((layout != "other") & (F.col("first_month") >= first_curated_month)).alias("curated"),
    )


def feed_month_coverage(files: DataFrame, ranges: dict[str, tuple[str, str]] = FEED_RANGES) -> DataFrame:
    """Every month of each feed's scanned range: whether a file exists, whether it is empty."""
    spark = files.sparkSession
    spans = spark.createDataFrame([(f, lo, hi) for f, (lo, hi) in ranges.items()], "feed string, lo string, hi string")
    start = F.to_date(F.concat(F.col("lo"), F.lit("-01")))
    end = F.to_date(F.concat(F.col("hi"), F.lit("-01")))
    months = spans.select("feed", F.explode(F.sequence(start, end, F.expr("INTERVAL 1 MONTH"))).alias("d")).select(
        "feed", F.date_format("d", "yyyy-MM").alias("month")
    )
    listed = files.select("feed", F.col("file_month").alias("month"), "path", "size_bytes")
    joined = months.join(listed, ["feed", "month"], "left")
    return joined.select(
        "feed",
        "month",
        F.col("path").isNotNull().alias("present"),
        F.coalesce(F.col("size_bytes") == 0, F.lit(False)).alias("empty"),
        "path",
    )


# Reference SQL (DuckDB) over the feed_files listing.
MANIFEST_SQL = r"""
WITH kept AS (
  SELECT feed, file_month AS month, path,
         regexp_replace(header, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS header
  FROM feed_files WHERE header IS NOT NULL
), flagged AS (
  SELECT *, CASE WHEN lag(header) OVER w IS NULL OR lag(header) OVER w = '' OR header <> lag(header) OVER w
                 THEN 1 ELSE 0 END AS opens
  FROM kept WINDOW w AS (PARTITION BY feed ORDER BY month, path)
), manifest AS (
  SELECT feed, month, path, header,
         CAST(SUM(opens) OVER (PARTITION BY feed ORDER BY month, path ROWS UNBOUNDED PRECEDING) AS INTEGER) AS schema_version
  FROM flagged
), changes AS (
  SELECT feed, schema_version, arg_min(month, month) AS month, arg_min(path, month) AS path,
         arg_min(header, month) AS header, COUNT(*) AS files, MIN(month) AS first_month, MAX(month) AS last_month
  FROM manifest GROUP BY ALL
), columns AS (
  SELECT feed, schema_version, CAST(p.i AS INTEGER) AS position, p.piece AS raw_name,
         lower(regexp_replace(p.piece, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')) AS column_name
  FROM changes, LATERAL (SELECT generate_subscripts(string_split(header, ','), 1) AS i, unnest(string_split(header, ',')) AS piece) p
  WHERE header <> ''
)"""

INGEST_RAW_VERSIONS_SQL = MANIFEST_SQL + "\nSELECT * FROM manifest"
SCHEMA_CHANGES_SQL = MANIFEST_SQL + "\nSELECT * FROM changes"
VERSION_COLUMNS_SQL = MANIFEST_SQL + "\nSELECT * FROM columns"
VERSION_LAYOUTS_SQL = MANIFEST_SQL + """
, names AS (SELECT feed, schema_version, list(column_name) AS names FROM columns GROUP BY ALL)
SELECT c.feed, c.schema_version, l.layout, l.layout <> 'other' AND c.first_month >= '2015-01' AS curated
FROM changes c LEFT JOIN names n USING (feed, schema_version),
LATERAL (SELECT CASE
    WHEN n.names IS NULL THEN 'other'
    WHEN list_contains(n.names, 'pickup_date') AND list_contains(n.names, 'locationid') THEN 'pickup_only'
    WHEN list_contains(n.names, 'pulocationid') AND list_contains(n.names, 'dolocationid') THEN 'zone_ids'
    WHEN list_contains(n.names, 'pickup_longitude') AND list_contains(n.names, 'pickup_latitude')
     AND list_contains(n.names, 'dropoff_longitude') AND list_contains(n.names, 'dropoff_latitude') THEN 'coordinates'
    ELSE 'other' END AS layout) l"""

FEED_MONTH_COVERAGE_SQL = """
WITH spans(feed, lo, hi) AS (VALUES ('fhv', DATE '2015-01-01', DATE '2020-12-01'), ('fhvhv', DATE '2019-01-01', DATE '2020-12-01'),
                                    ('green', DATE '2013-01-01', DATE '2020-12-01'), ('yellow', DATE '2009-01-01', DATE '2020-12-01')),
months AS (SELECT feed, strftime(d, '%Y-%m') AS month FROM spans, LATERAL (SELECT unnest(range(lo, hi + INTERVAL 1 DAY, INTERVAL 1 MONTH)) AS d))
SELECT m.feed, m.month, f.path IS NOT NULL AS present, COALESCE(f.size_bytes = 0, false) AS empty, f.path
FROM months m LEFT JOIN feed_files f ON f.feed = m.feed AND f.file_month = m.month"""
