"""Split documents into shards of nearly equal bytes without separating equal texts.

Groups of equal texts are put in a fixed order and cut into contiguous shards. The smallest shard
capacity for which the cuts suffice is found by binary search; each try fills shards greedily.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegrid.llm.tables import running_total, written

SHARDS = 24
# Groups are ordered by hash. Small neighbours are summed into at most this many units, and groups
# larger than the same part of all bytes are units of their own, so the units stay few at any size.
UNITS = 1 << 16
ROWS_PER_CELL = 50_000


def smallest_capacity(sizes: list[int], shards: int) -> int:
    """The least capacity with which ``shards`` contiguous shards hold all ``sizes``."""
    totals = [0, *accumulate(sizes)]
    low, high = max([0, *sizes, -(-totals[-1] // shards)]), totals[-1]
    while low < high:
        middle = (low + high) // 2
        if _shards_needed(totals, 0, middle) <= shards:
            high = middle
        else:
            low = middle + 1
    return low


def _shards_needed(totals: list[int], start: int, capacity: int) -> int:
    """How many shards greedy filling takes from unit ``start`` on."""
    needed = 0
    while start < len(totals) - 1:
        start = bisect_right(totals, totals[start] + capacity) - 1
        needed += 1
    return needed


def contiguous_shards(sizes: list[int], shards: int) -> list[int]:
    """The shard of each unit. No shard exceeds the smallest feasible capacity.

    Within that limit each cut is placed where the rest divides evenly, so that a unit larger than
    a fair share leaves no shard empty that could be filled.
    """
    capacity = smallest_capacity(sizes, shards)
    totals = [0, *accumulate(sizes)]
    chosen, start = [], 0
    for shard in range(shards):
        furthest = bisect_right(totals, totals[start] + capacity) - 1
        fair = totals[start] + (totals[-1] - totals[start]) / (shards - shard)
        end = bisect_right(totals, fair) - 1
        if end < furthest and totals[end + 1] - fair < fair - totals[end]:
            end += 1
        end = min(max(end, start + 1), furthest)
        if _shards_needed(totals, end, capacity) > shards - shard - 1:
            end = furthest
        chosen += [shard] * (end - start)
        start = end
    return chosen


def shard_documents(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", shards: int = SHARDS) -> DataFrame:
    """One row per document: ``id``, ``size``, ``text_crc32``, ``shard`` and ``slot``, its place there.

    The size is the text's UTF-8 bytes plus 8. Null texts count as equal to each other, with no
    bytes. Slots run from 0 without gaps; rows that share an id are ordered arbitrarily among
    themselves. Other columns are not carried along; an empty table gives an empty result.
    """
    spark = documents.sparkSession
    text = F.col(text_column)
    rows = written(
        documents.select(
            F.col(id_column).alias("id"),
            (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long").alias("size"),
            F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("group"),
        ),
        "document-sizes",
    )
    count, total = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    unit = F.shiftright("group", 64 - UNITS.bit_length() + 1)
    groups = written(rows.groupBy("group").agg(F.sum("size").alias("size")).withColumn("unit", unit), "text-groups")
    is_large = F.col("size") > total // UNITS
    # Both lists are bounded by the number of units.
    small = groups.where(~is_large).groupBy("unit").agg(F.sum("size").alias("size")).collect()
    large = groups.where(is_large).collect()
    units = sorted([(r["unit"], 0, 0, r["size"]) for r in small] + [(r["unit"], 1, r["group"], r["size"]) for r in large])
    chosen = contiguous_shards([u[-1] for u in units], shards)

    placed = [(u[0], s) for u, s in zip(units, chosen) if not u[1]], [(u[2], s) for u, s in zip(units, chosen) if u[1]]
    by_unit = spark.createDataFrame(placed[0], "unit bigint, unit_shard int")
    by_group = spark.createDataFrame(placed[1], "group bigint, group_shard int")
    sharded = (
        rows.withColumn("unit", unit)
        .join(F.broadcast(by_group), "group", "left")
        .join(F.broadcast(by_unit), "unit", "left")
        .select("id", "size", "text_crc32", F.coalesce("group_shard", "unit_shard").alias("shard"), F.lit(1).alias("one"))
    )
    cells = max(1, count // (shards * ROWS_PER_CELL))
    sharded = sharded.withColumn("cell", F.pmod(F.xxhash64("id"), F.lit(cells)))
    return running_total(sharded, ["shard"], "cell", ["id"], "one", "slot").select("id", "size", "text_crc32", "shard", "slot")
