"""Named Parquet tables in a folder: ``<root>/<name>.parquet`` (a file or a folder of parts)."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# The six raw trip tables, one per raw layout.
RAW_TRIP_TABLES = (
    "yellow_zone_trips",
    "yellow_coord_trips",
    "green_zone_trips",
    "green_coord_trips",
    "fhv_zone_trips",
    "fhv_base_trips",
)
ZONE_SHAPES = "zone_shapes"
ZONE_ARCHIVES = "zone_archives"
ZONE_MAPS = "zone_maps"
# The curated tables, where a folder holds them ready-made.
CURATED_FHV, CURATED_GREEN, CURATED_YELLOW = "curated_fhv", "curated_green", "curated_yellow"
# Validated tables keep their bad rows in a partition of this name, which batch reads leave out.
QUARANTINED = "quarantined"
FEED_FILES = "feed_files"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of one named table, without its quarantined rows."""
    df = spark.read.parquet(table_path(root, name))
    return df.where(~F.col(QUARANTINED).cast("boolean")).drop(QUARANTINED, "reason") if QUARANTINED in df.columns else df


def has_table(spark: SparkSession, root: str, name: str) -> bool:
    """Whether ``root`` holds the named table, completely written."""
    try:
        read_table(spark, root, name)
    except AnalysisException:
        return False
    return True


def stream_table(spark: SparkSession, root: str, name: str, schema: StructType | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one named table; new files under it are picked up as they land.

    The file source needs a folder or a glob. The one-character class in ``.parque[t]`` turns
    the table path into a glob that matches exactly that path, whether it is a single file or
    a folder of part files.
    """
    if schema is None:
        schema = read_table(spark, root, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{root.rstrip('/')}/{name}.parque[t]")


