"""Streaming validation: route raw rows with a bad pickup time to quarantine, the rest onward."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ridegrid.plans.quality import mark_by_pickup
from ridegrid.sources.tables import QUARANTINED


def route_batch(table: str, path: str):
    """A ``foreachBatch`` function writing one batch to its own folder, bad rows in their own partition.

    A replayed batch overwrites its own folder, so each raw row is written exactly once.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        mark_by_pickup(batch, table).write.mode("overwrite").partitionBy(QUARANTINED).parquet(f"{path}/batch_id={batch_id}")

    return write
