"""Select documents so that a tree of sources meets target weights.

The token budget is handed down the tree level by level. Siblings share their parent's budget by
weight; what one of them cannot fill goes to its siblings first, and only what a whole branch
cannot fill reaches the branch's own siblings. Each leaf then takes whole passes over its documents
and the first part of one more, in an order that the seed fixes for each pass.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridegrid.llm.tables import running_total, written
from ridegrid.operators.sizing import broadcast_if_small

# Each leaf's order is cut into this many ranges, so that no task sorts a whole leaf.
CELL_BITS = 12


def _weight(level: str, weights: Mapping[str, Mapping[str, float]], damping: float) -> Column:
    """A node's weight: the listed one, 1 if its level lists others, else its size damped by a power."""
    listed = weights.get(level)
    if not listed:
        return F.pow(F.col("held").cast("double"), F.lit(damping))
    known = F.create_map(*[F.lit(x) for pair in listed.items() for x in pair])
    return F.coalesce(F.element_at(known, F.col(level)), F.lit(1.0)).cast("double")


def _shared(nodes: DataFrame, limit: Column, weight: Column) -> DataFrame:
    """Divide each parent's ``budget`` among its children by weight, none above its limit.

    Children are filled in the order in which they reach their limits; the rest share what is
    left. One pass over the siblings gives the exact division.
    """
    siblings = Window.partitionBy("parent")
    order = siblings.orderBy("_fills_at")
    nodes = nodes.withColumn("_limit", limit.cast("double")).withColumn("_weight", F.greatest(weight, F.lit(1e-12)))
    nodes = nodes.withColumn("_fills_at", F.col("_limit") / F.col("_weight"))
    before = F.coalesce(F.sum("_limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("_weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    nodes = nodes.withColumn("_rate", (F.col("budget") - before) / open_weight)
    rate = F.max(F.when(F.col("_fills_at") > F.col("_rate"), F.col("_rate"))).over(siblings)
    nodes = nodes.withColumn("_rate", rate)
    open_share = F.least(F.col("_limit"), F.col("_weight") * F.greatest("_rate", F.lit(0.0)))
    given = F.when(F.col("_rate").isNull(), F.col("_limit")).otherwise(open_share)
    return nodes.withColumn("budget", given)


def _path(levels: Sequence[str]) -> Column:
    """A node of the tree as one value; null level values are equal to each other there."""
    return F.struct(F.lit(0).alias("root"), *levels)


def leaf_budgets(
    leaves: DataFrame, levels: Sequence[str], budget: float, weights: Mapping[str, Mapping[str, float]], damping: float, epochs: int
) -> DataFrame:
    """For leaves (levels and ``held`` tokens) the tokens that each may give: ``node``, ``held``, ``budget``."""
    above = leaves.select(_path([]).alias("node")).distinct().withColumn("budget", F.lit(float(budget)))
    for depth, level in enumerate(levels):
        nodes = leaves.groupBy(_path(levels[:depth]).alias("parent"), _path(levels[: depth + 1]).alias("node"), level).agg(F.sum("held").alias("held"))
        nodes = nodes.join(above.select(F.col("node").alias("parent"), "budget"), "parent")
        above = _shared(nodes, F.col("held") * epochs, _weight(level, weights, damping)).select("node", "held", "budget")
    return above


def mix_sources(
    documents: DataFrame,
    levels: Sequence[str],
    tokens: Column,
    share: float = 1.0,
    weights: Mapping[str, Mapping[str, float]] | None = None,
    damping: float = 0.5,
    epochs: int = 1,
    seed: int = 0,
    id_column: str = "doc_id",
) -> DataFrame:
    """The selected rows of ``documents``, each with the number of its pass in ``_epoch`` (from 0).

    ``levels`` names the tree's columns from the root down, ``tokens`` gives a row's size and
    ``share`` the budget as a part of all tokens. ``weights`` maps a level to weights of its
    values; levels without weights use their size to the power ``damping``. A leaf is passed over
    at most ``epochs`` times.

    Defined cases: null level values form branches of their own; rows without tokens cost nothing
    and are kept if their place in the order is reached, and a leaf without any tokens is kept
    whole; rows that share an id stand together. All
    columns are carried along.
    """
    leaf = _path([F.col(level).alias(f"level_{i}") for i, level in enumerate(levels)])
    names = [f"level_{i}" for i in range(len(levels))]
    sizes = documents.select(leaf.alias("node"), F.col(id_column).alias("id"), F.coalesce(tokens, F.lit(0)).cast("long").alias("tokens"))
    sizes = written(sizes, "token-counts")
    leaves = written(sizes.groupBy("node").agg(F.sum("tokens").alias("held")).select("node.*", "held"), "leaves")
    total = leaves.agg(F.coalesce(F.sum("held"), F.lit(0))).first()[0]
    by_name = {name: (weights or {}).get(level, {}) for name, level in zip(names, levels)}
    budgets = leaf_budgets(leaves, names, total * share, by_name, damping, epochs)
    # Half a token of tolerance: sums of doubles may miss a whole pass by a fraction.
    whole = F.least(F.floor((F.col("budget") + 0.5) / F.col("held")), F.lit(epochs))
    passes = F.when(F.col("held") > 0, whole).otherwise(1).cast("int")
    part = F.when(F.col("passes") < epochs, F.col("budget") - F.col("passes") * F.col("held")).otherwise(0)
    budgets = budgets.withColumn("passes", passes).withColumn("part", part)
    budgets = written(budgets.select("node", "passes", "part"), "leaf-budgets")

    # The last, partial pass ends at the place in its order where the budget is used up, to the
    # nearest document.
    ordered = sizes.join(broadcast_if_small(budgets), "node").withColumn("place", F.xxhash64(F.lit(seed), "passes", "id"))
    ordered = ordered.withColumn("cell", F.shiftright("place", 64 - CELL_BITS))
    ordered = running_total(ordered, ["node"], "cell", ["place"], "tokens", "before")
    ends = ordered.where(F.col("before") + F.col("tokens") / 2 < F.col("part")).groupBy("node").agg(F.max("place").alias("end"))
    chosen = written(budgets.join(ends, "node", "left").select(F.col("node").alias("_node"), F.col("passes").alias("_passes"), F.col("end").alias("_end")), "passes")

    rows = documents.withColumn("_node", leaf).join(broadcast_if_small(chosen), "_node")
    in_last = F.xxhash64(F.lit(seed), "_passes", id_column) <= F.col("_end")
    uses = F.col("_passes") + F.coalesce(in_last, F.lit(False)).cast("int")
    epoch = F.explode(F.sequence(F.lit(0), uses - 1)).alias("_epoch")
    return rows.where(uses > 0).select(*documents.columns, epoch)
