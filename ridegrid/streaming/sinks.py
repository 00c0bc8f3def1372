"""An idempotent sink for updated aggregates, and its reader.

Each micro-batch's updated rows are written to ``<path>/batch_id=<n>``, replacing that folder
if the batch is replayed after a failure, so every batch lands exactly once. The current
result is, per key, the row of the latest batch that updated it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_writer(path: str, prepare: Callable[[DataFrame], DataFrame] = lambda batch: batch):
    """A ``foreachBatch`` function writing each prepared batch to its own, replaceable folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        prepare(batch).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def latest_rows(spark: SparkSession, path: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Per key, the values from the highest batch that wrote the key."""
    updates = spark.read.parquet(path)
    latest = F.max_by(F.struct(*values), F.col("batch_id"))
    return updates.groupBy(*keys).agg(latest.alias("_v")).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])
