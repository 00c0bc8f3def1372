"""Incremental merge: new curated files -> the day-partitioned pickup table, exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridegrid.plans.merge import merge_pickups
from ridegrid.settings import FHV, GREEN, YELLOW


def start_incremental_merge(
    spark: SparkSession,
    curated: dict[str, str],
    target: str,
    checkpoint: str,
    available_now: bool = True,
):
    """Start a stream that merges curated files added since the last committed batch.

    ``curated`` maps ``FHV``, ``Green`` and ``Yellow`` to curated Parquet folders that only ever
    gain files. The file sink commits each batch's files in its own log together with the
    checkpoint, so after any stop and restart every curated row is merged once: never twice,
    never lost. Readers must read ``target`` through Spark, which honours that log; the target
    therefore belongs to this stream alone.
    """
    frames = {}
    for category in (FHV, GREEN, YELLOW):
        path = curated[category]
        schema = spark.read.parquet(path).schema
        frames[category] = spark.readStream.schema(schema).parquet(path)
    merged: DataFrame = merge_pickups(frames[FHV], frames[GREEN], frames[YELLOW])
    writer = (
        merged.repartition("year", "month", "day")
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("year", "month", "day")
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(target)

