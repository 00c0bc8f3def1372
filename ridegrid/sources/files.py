"""Monthly raw CSV files: listing them, reading their header lines, reading one schema version.

These produce the same listing the manifest jobs consume (``path, feed, file_month, header,
size_bytes, last_modified``) straight from a folder of ``<feed>_tripdata_YYYY-MM.csv`` files.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridegrid.functions.text import file_feed, file_month

# Small jobs over single files that run at the same time.
FILES_AT_ONCE = 8
# How monthly files are read and landed: text is kept as it is, blanks around it included.
CSV_FORMAT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def list_monthly_files(spark: SparkSession, root: str, glob: str = "*_tripdata_*.csv") -> DataFrame:
    """``path, feed, file_month, size_bytes, last_modified`` of every monthly file under ``root``.

    Only file metadata is read (the ``content`` column is never selected, so Spark does not
    open the files); months without a file simply have no row, and neither do files whose name has
    no month. Spark's file sources skip zero-byte files, so an empty monthly file is not listed here either.
    """
    listed = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", "length", "modificationTime")
    )
    return listed.select(
        "path",
        file_feed("path").alias("feed"),
        file_month("path").alias("file_month"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("last_modified"),
    ).where("file_month is not null")


def read_headers(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """``path, header``: the first line of each file. Empty files have no line and so no row.

    A large file is read in splits, whose first lines arrive in any order, so only the split at byte 0
    counts. One small task for each file stops at its first line; a few of them run at once.
    """

    def first_line(path: str) -> tuple[str, str] | None:
        row = spark.read.text(path).where("_metadata.file_block_start = 0").select("value").first()
        return row and (path, row["value"])

    with ThreadPoolExecutor(FILES_AT_ONCE) as pool:
        return spark.createDataFrame([r for r in pool.map(first_line, paths) if r], "path string, header string")


def file_listing(
    spark: SparkSession, root: str, feeds: Mapping[str, tuple[int, int]] | None = None
) -> DataFrame:
    """The listing with headers, as the manifest jobs expect it (NULL header for empty files).

    ``feeds`` keeps only the named feeds, each within its first and last year.
    """
    listed = list_monthly_files(spark, root)
    if feeds is not None:
        listed = in_feed_years(listed, feeds)
    # One path for each feed and month, so the list is short.
    headers = read_headers(spark, [r["path"] for r in listed.select("path").collect()])
    return listed.join(headers, "path", "left").select(
        "path", "feed", "file_month", "header", "size_bytes", "last_modified"
    )


def in_feed_years(files: DataFrame, feeds: Mapping[str, tuple[int, int]]) -> DataFrame:
    """The files of the named feeds whose month lies in the feed's years, both ends included."""
    year = F.substring("file_month", 1, 4).cast("int")
    wanted = F.lit(False)
    for feed, (first, last) in feeds.items():
        wanted = wanted | ((F.col("feed") == feed) & year.between(first, last))
    return files.where(wanted)


def holds_line_breaks(spark: SparkSession, paths: Sequence[str] | str) -> bool:
    """Whether a field of these CSV files holds a line break: then some line has an odd number of quotes."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(paths).where(quotes % 2 == 1).isEmpty()


def read_raw(spark: SparkSession, paths: Sequence[str] | str, schema: StructType | str | None = None, line_breaks: bool = False) -> DataFrame:
    """Read one schema version of raw CSV files, binding columns by header name.

    ``enforceSchema`` is off, so a file whose header disagrees with the given schema fails
    instead of silently binding values by position. Without a schema every column is text.
    An empty field is NULL, and a quote within a quoted field is doubled. Files whose fields hold
    ``line_breaks`` cannot be split, so each is read by one task.
    """
    reader = spark.read.options(**CSV_FORMAT).option("enforceSchema", False).option("mode", "PERMISSIVE").option("multiLine", line_breaks)
    if schema:
        reader = reader.schema(schema)
    return reader.csv(paths)
