"""Small helpers shared by the text operators: written intermediate tables and running totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridegrid.session import fresh_dir, prepare

# Arrow batches of long texts are bounded by bytes, not only by rows.
_BATCH_BYTES = 8 << 20


def prepare_text_session(spark: SparkSession) -> SparkSession:
    """Session settings for the text operators: small Arrow batches, so that Python memory is bounded."""
    prepare(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(_BATCH_BYTES))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")
    return spark


def read_columns(spark: SparkSession, source_dir: str, table: str, *columns: str) -> DataFrame:
    """The named columns of one Parquet table of ``source_dir``."""
    return prepare_text_session(spark).read.parquet(f"{source_dir}/{table}.parquet").select(*columns)


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later steps then start from files that survive a lost executor instead of repeating the work.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def running_total(
    df: DataFrame, group: Sequence[str], cell: str, order: Sequence[str], value: str, before: str
) -> DataFrame:
    """Add ``before``: the sum of ``value`` over earlier rows of the same group.

    ``cell`` cuts each group into consecutive ranges of the order, so no task sorts a whole group:
    rows are summed within their cell, and each cell starts at the total of the cells before it.
    """
    totals = df.groupBy(*group, cell).agg(F.sum(value).alias("_cell_total"))
    earlier = Window.partitionBy(*group).orderBy(cell).rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(*group, cell, F.coalesce(F.sum("_cell_total").over(earlier), F.lit(0)).alias("_cell_start"))
    within = Window.partitionBy(*group, cell).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inside = df.withColumn("_inside", F.coalesce(F.sum(value).over(within), F.lit(0)))
    return (
        inside.join(starts, [*group, cell])
        .withColumn(before, (F.col("_cell_start") + F.col("_inside")).cast("long"))
        .drop("_cell_start", "_inside")
    )
