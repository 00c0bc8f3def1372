"""Set operations: SQL ``UNION`` (distinct) and ``UNION ALL`` (bag) by column name."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def union_all(*dfs: DataFrame) -> DataFrame:
    """Stack frames by column name and keep every row, repeats included."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def union_distinct(*dfs: DataFrame) -> DataFrame:
    """Stack frames and keep one copy of each distinct row; NULL equals NULL.

    One ``distinct`` over the whole union: Spark pre-aggregates in every map task and shuffles
    once, on a hash of all columns, so no single value of one column can skew the exchange.
    Repeats are judged on the given columns only, so two real trips that agree on every
    projected column collapse into one row.
    """
    return union_all(*dfs).distinct()
