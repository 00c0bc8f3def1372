"""Connected groups of linked documents, computed without gathering links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegrid.llm.tables import written


def _least(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("m"))


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For each id in ``links`` (a, b) the smallest id that links reach, as (id, label).

    Rounds of two steps turn the links into stars around the smallest ids: every id hands its
    smallest neighbour first to its larger neighbours, then to its smaller ones. Rounds grow with
    the logarithm of the longest chain. Minima combine before the shuffle, so ids with very many
    links do no harm.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    edges = written(edges, "edges")
    while True:
        # Finished when no centre is itself attached to another one, nor any id to two centres.
        centres = edges.select(F.col("b").alias("a")).distinct()
        twice = edges.groupBy("a").count().where("count > 1").select("a")
        if edges.select("a").join(centres, "a", "left_semi").union(twice).isEmpty():
            return edges.select(F.col("a").alias("id"), F.col("b").alias("label")).union(
                centres.select("a", F.col("a").alias("label"))
            )
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = _least(both).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.distinct()
        to_least = larger.join(_least(larger), "a")
        smaller = to_least.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        own = to_least.select("a", F.col("m").alias("b"))
        edges = written(smaller.union(own).distinct(), "edges")
