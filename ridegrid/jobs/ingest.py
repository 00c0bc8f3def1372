"""Jobs over the listing of monthly source files and the raw trip tables it describes."""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.functions.text import file_feed, file_month, versioned_key
from ridegrid.jobs.common import TripSources
from ridegrid.operators.conform import TRIP_COLUMNS, conform, layout_of
from ridegrid.operators.setops import union_all, union_distinct
from ridegrid.operators.sizing import broadcast_if_small
from ridegrid.plans import ingest, matching, quality
from ridegrid.plans.curate import FHV_SOURCES, GREEN_SOURCES, YELLOW_SOURCES, with_zones
from ridegrid.plans.merge import tagged_trips
from ridegrid.session import fresh_dir
from ridegrid.settings import CATEGORIES, FHV, GREEN, YELLOW
from ridegrid.sources.files import CSV_FORMAT, FILES_AT_ONCE, file_listing, holds_line_breaks, in_feed_years, read_raw
from ridegrid.sources.sinks import write_curated
from ridegrid.sources.tables import CURATED_FHV, CURATED_GREEN, CURATED_YELLOW, RAW_TRIP_TABLES, ZONE_SHAPES, table_path

# Folder levels of landed rows.
PLACE = ("feed", "schema_version", "file_month")
# First and last year of each feed's files.
FEED_YEARS = {feed: (int(first[:4]), int(last[:4])) for feed, (first, last) in ingest.FEED_RANGES.items()}
# Rows of one landed CSV file at most. Several files can be read at once even where fields hold line breaks.
LANDED_ROWS = 5_000_000
CATEGORY_OF_FEED = {"fhv": FHV, "fhvhv": FHV, "green": GREEN, "yellow": YELLOW}


def _manifest(src: TripSources) -> DataFrame:
    return ingest.assign_schema_versions(src.feed_files)


def ingest_raw_versions(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Number each feed's files by schema version and write the manifest as a table.

    The files that open a version are written beside it as a report of schema changes.
    """
    src = TripSources(spark, source_dir)
    target = target or fresh_dir(spark, "manifest")
    _manifest(src).write.mode("errorifexists").parquet(f"{target}/manifest")
    manifest = spark.read.parquet(f"{target}/manifest")
    ingest.schema_changes(manifest).write.mode("errorifexists").parquet(f"{target}/schema_changes")
    return manifest.select(*ingest.MANIFEST_COLUMNS)


def schema_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The file and header that open each schema version."""
    return ingest.schema_changes(_manifest(TripSources(spark, source_dir)))


def version_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each version's columns in order, with normalised names."""
    return ingest.version_columns(ingest.schema_changes(_manifest(TripSources(spark, source_dir))))


def version_layouts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each version's raw layout and whether curation reads it."""
    changes = ingest.schema_changes(_manifest(TripSources(spark, source_dir)))
    return ingest.version_layouts(changes, ingest.version_columns(changes))


def feed_month_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per feed and scanned month, whether a file exists and whether it is empty."""
    return ingest.feed_month_coverage(TripSources(spark, source_dir).feed_files)


def file_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows and bad pickups per monthly file, with its schema version."""
    src = TripSources(spark, source_dir)
    tables = {name: src.table(name) for name in RAW_TRIP_TABLES}
    return quality.file_row_counts(src.feed_files, _manifest(src), tables)


def _land(src: TripSources, manifest: DataFrame, target: str) -> dict[str, DataFrame]:
    """Land every raw row under ``<table>/feed=/schema_version=/file_month=``, repeats kept.

    The write replaces the month folders that it lands. When earlier files appear, versions are
    numbered anew and a month moves to another version's folder; the folder it leaves is not read
    any more, because only the places that the manifest names now count. A file missing from the
    manifest lands with a NULL version and the month of its name.
    """
    places = manifest.select(F.col("path").alias("_path"), F.col("feed").alias("_feed"), "schema_version", F.col("month").alias("_month"))
    places = broadcast_if_small(places)
    current = broadcast_if_small(manifest.select("feed", "schema_version", F.col("month").alias("file_month")).distinct())
    landed = {}
    for name in RAW_TRIP_TABLES:
        raw = src.table(name)
        placed = raw.join(places, raw["src_file"] == places["_path"], "left").select(
            *[raw[c] for c in raw.columns],
            F.coalesce(F.col("_feed"), file_feed("src_file")).alias("feed"),
            F.col("schema_version"),
            F.coalesce(F.col("_month"), file_month("src_file")).alias("file_month"),
        )
        (
            # Months are gathered in few files, but a large month is split among tasks.
            placed.hint("rebalance", *PLACE)
            .write.partitionBy(*PLACE)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .parquet(f"{target}/{name}")
        )
        rows = src.spark.read.schema(placed.schema).parquet(f"{target}/{name}")
        known = rows.join(current, list(PLACE), "left_semi")
        # Months without a version are those of files that the manifest does not list.
        unknown = rows.where("schema_version is null").join(current, ["feed", "file_month"], "left_anti").select(*rows.columns)
        landed[name] = known.select(*rows.columns).unionByName(unknown)
    return landed


def stage_raw_trips(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Land all raw rows by feed, schema version and month; a rerun replaces a month, never doubles it.

    Returns the rows landed per table, feed, version and month.
    """
    src = TripSources(spark, source_dir)
    landed = _land(src, _manifest(src), target or fresh_dir(spark, "staged"))
    return union_all(
        *[rows.groupBy(F.lit(name).alias("raw_table"), *PLACE).agg(F.count(F.lit(1)).alias("rows")) for name, rows in landed.items()]
    )


def curate_staged_versions(
    spark: SparkSession, source_dir: str, target: str | None = None, feeds: Mapping[str, tuple[int, int]] = FEED_YEARS
) -> DataFrame:
    """From monthly files to curated trips: select by feed and year, number versions, land, curate.

    Each landed version is read by its own layout. Versions that curation does not read, and rows
    of unlisted files, are left out. One curated table per category is written to ``target``,
    which then serves as a source folder of the reports. Returns all of them, tagged by category.
    """
    src = TripSources(spark, source_dir)
    target = target or fresh_dir(spark, "staged-versions")
    manifest = ingest.assign_schema_versions(in_feed_years(src.feed_files, feeds))
    changes = ingest.schema_changes(manifest)
    layouts = ingest.version_layouts(changes, ingest.version_columns(changes)).where("curated")
    landed = _land(src, manifest, f"{target}/landed")

    sources: dict[str, list[DataFrame]] = {category: [] for category in CATEGORIES}
    for rows in landed.values():
        versions = rows.select("feed", "schema_version").distinct().join(layouts, ["feed", "schema_version"]).collect()
        for feed, kind in sorted({(v["feed"], v["layout"]) for v in versions}):
            category = CATEGORY_OF_FEED[feed]
            numbers = [v["schema_version"] for v in versions if (v["feed"], v["layout"]) == (feed, kind)]
            part = rows.where((F.col("feed") == feed) & F.col("schema_version").isin(numbers))
            sources[category].append(conform(part, layout_of(category, kind)))
    return _write_categories(src, sources, target)


def _write_categories(src: TripSources, sources: dict[str, list[DataFrame]], target: str, mode: str = "errorifexists") -> DataFrame:
    """Curate each category's conformed trips and write its table; returns all of them, tagged.

    With the zone shapes beside them, ``target`` then serves as a source folder of the reports.
    """
    tables = {}
    for category, name in ((FHV, CURATED_FHV), (GREEN, CURATED_GREEN), (YELLOW, CURATED_YELLOW)):
        parts = sources[category] or [conform(src.spark.createDataFrame([], "none string"), layout_of(category, "zone_ids"))]
        curated = with_zones(union_distinct(*parts), src.zone_table, category != FHV, src.zones_broadcastable)
        write_curated(curated, table_path(target, name), mode)
        tables[category] = src.spark.read.schema(curated.schema).parquet(table_path(target, name))
    write_curated(src.zone_shapes, table_path(target, ZONE_SHAPES), mode)
    return tagged_trips(tables[FHV], tables[GREEN], tables[YELLOW])


def _land_files(spark: SparkSession, manifest: DataFrame, target: str) -> dict[tuple[str, int], DataFrame]:
    """Land each month's files as CSV under ``<feed>_tripdata_<version>/YYYY-MM``; returns the rows of each version.

    Landing a month again replaces its folder. Only the folders that the manifest names are read, so
    months that earlier landings left elsewhere do not count.
    """
    place = versioned_key("feed", "schema_version", "month")
    months = manifest.groupBy("feed", "schema_version", place.alias("place")).agg(F.collect_list("path").alias("paths")).collect()
    landed = {}
    for version in {(month["feed"], month["schema_version"]) for month in months}:
        own = [month for month in months if (month["feed"], month["schema_version"]) == version]
        paths = [path for month in own for path in month["paths"]]
        line_breaks = holds_line_breaks(spark, paths)
        schema = read_raw(spark, paths).schema

        def land(month) -> str:
            rows = read_raw(spark, month["paths"], schema, line_breaks)
            folder = f"{target}/{month['place']}"
            rows.write.options(**CSV_FORMAT, compression="gzip").option("maxRecordsPerFile", LANDED_ROWS).mode("overwrite").csv(folder)
            return folder

        with ThreadPoolExecutor(FILES_AT_ONCE) as pool:
            rows = read_raw(spark, list(pool.map(land, own)), schema, line_breaks)
        landed[version] = rows.toDF(*[name.strip().lower() for name in rows.columns])
    return landed


def curate_csv_files(
    spark: SparkSession, files_dir: str, source_dir: str, target: str | None = None, feeds: Mapping[str, tuple[int, int]] | None = None
) -> DataFrame:
    """From a folder of monthly ``<feed>_tripdata_YYYY-MM.csv`` files to curated trips.

    The files are found, versioned by their header lines, landed by version and month, and curated by
    the layout that each version's header shows: ``tpep_`` columns are yellow trips, ``lpep_`` columns
    green ones, all others for-hire trips. ``source_dir`` holds the zone shapes. ``target`` gets the
    manifest, the report of schema changes, the landed files and one table for each category; running
    the job again replaces them. Returns all curated trips, tagged by category.
    """
    src = TripSources(spark, source_dir)
    target = target or fresh_dir(spark, "csv-files")
    ingest.assign_schema_versions(file_listing(spark, files_dir, feeds)).write.mode("overwrite").parquet(f"{target}/manifest")
    manifest = spark.read.parquet(f"{target}/manifest")
    changes = ingest.schema_changes(manifest)
    changes.write.mode("overwrite").parquet(f"{target}/schema_changes")
    kinds = ingest.version_layouts(changes, ingest.version_columns(changes)).join(changes, ["feed", "schema_version"])
    landed = _land_files(spark, manifest, f"{target}/landed")
    sources: dict[str, list[DataFrame]] = {category: [] for category in CATEGORIES}
    for version in kinds.select("feed", "schema_version", "layout", F.lower("header").alias("header")).collect():
        category = YELLOW if "tpep_" in version["header"] else GREEN if "lpep_" in version["header"] else FHV
        rows = landed[version["feed"], version["schema_version"]]
        sources[category].append(conform(rows, layout_of(category, version["layout"])))
    return _write_categories(src, sources, target, "overwrite")


def match_unknown_layouts(spark: SparkSession, source_dir: str, unknown: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Which trip column each column of an undescribed raw table holds, and which matches are doubtful.

    ``unknown`` names the tables to match. Without it, each raw trip table in turn is treated as unknown and matched
    against the other ones, which shows how far the matches can be trusted.
    """
    src = TripSources(spark, source_dir)
    layouts = dict((*FHV_SOURCES, *GREEN_SOURCES, *YELLOW_SOURCES))
    known = {name: matching.profiles(src.table(name)) for name in layouts}
    new = known if unknown is None else {name: matching.profiles(rows) for name, rows in unknown.items()}
    matches = []
    for name, columns in new.items():
        examples: dict[str, list[matching.Profile]] = {trip: [] for trip in TRIP_COLUMNS}
        for other, layout in layouts.items():
            described = matching.described_columns(layout) if other != name else {}
            for profile in known[other]:
                if profile.column.lower() in described:
                    examples[described[profile.column.lower()]].append(profile)
        matches += [(name, *match) for match in matching.match_columns(columns, examples)]
    return spark.createDataFrame(matches, matching.MATCHES)
