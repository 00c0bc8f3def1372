"""Broadcast a join side only after checking its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A lookup up to this many rows is shipped to every task instead of shuffling the big side.
DEFAULT_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast when ``df`` has at most ``max_rows`` rows.

    Only lookup tables are checked this way, so counting them is cheap. A larger side is returned unhinted, so
    Spark plans a shuffle join and adaptive execution can still split skewed keys.
    """
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df
