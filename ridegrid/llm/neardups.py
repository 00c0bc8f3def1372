"""Groups of near-duplicate documents, by a chosen-path set similarity join.

A document is its set of word shingles. Two documents are linked when their sets overlap by at
least the wanted share of their union; linked documents form groups, also through others.

* Documents with equal sets are joined first, so that copies cost one comparison at most.
* Each set is sampled by minwise tokens. A tree branches the documents by the first token of its
  path; a pair of similarity s shares a branch with probability s, and 12 independent trees leave
  (1 - s) ** 12 of such pairs apart.
* Within a branch, every document is compared with the smallest one. That already connects groups
  of near copies of any size with one comparison each. Branches that still hold unconnected
  documents branch further by the path's next token until they are small, and small ones are
  compared exhaustively. What is still large at the end of the path is compared in blocks, within
  tasks that return links only.
* Where branches stay large, a pair has to share the whole path of a tree, which n trees miss with
  probability (1 - s ** 5) ** n. The documents of such branches pass through further trees, until
  this is no more than (1 - s) ** 12 either: 1.3e-10 at similarity 0.85, 4.1e-9 at 0.8.
* Every link is confirmed on the full sets. Outside the blocks, pairs that share far too few minwise
  tokens are dropped before that; this loses 1.4e-7 of the pairs of similarity 0.85.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegrid.llm.components import smallest_reachable
from ridegrid.llm.tables import written
from ridegrid.llm.words import mix, slices, words_of
from ridegrid.operators.sizing import broadcast_if_small

TREES = 12
DEPTH = 5
SMALL_NODE = 32
BLOCK = 1024
SEED = 20240229


def _distinct_shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Document index and hash of each distinct shingle, ordered by document.

    A text with fewer words than a shingle has one shingle: all its words.
    """
    words = words_of(texts, lower=True)
    at, hashes = words.runs(size)
    doc = words.doc[at]
    bounds = words.bounds()
    short = np.flatnonzero((np.diff(bounds) > 0) & (np.diff(bounds) < size))
    doc = np.concatenate((doc, short))
    hashes = np.concatenate((hashes, words.hash_spans(bounds[short], bounds[short + 1])))
    order = np.lexsort((hashes, doc))
    doc, hashes = doc[order], hashes[order]
    first = np.ones(len(doc), dtype=bool)
    first[1:] = (doc[1:] != doc[:-1]) | (hashes[1:] != hashes[:-1])
    return doc[first], hashes[first]


def _signatures(size: int, tokens: int, seed: int = SEED):
    """Task function: set size, a 128-bit digest of the set and its minwise tokens, drawn by ``seed``."""
    rng = np.random.default_rng(seed)
    flips = rng.integers(0, 2**64, tokens, dtype=np.uint64)
    factors = rng.integers(0, 2**64, tokens, dtype=np.uint64) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                doc, hashes = _distinct_shingles(part.column("text"), size)
                n = np.bincount(doc, minlength=part.num_rows)
                held = np.flatnonzero(n)
                digest = np.zeros((2, part.num_rows), dtype=np.uint64)
                least = np.zeros((part.num_rows, tokens), dtype=np.int32)
                if len(held):
                    starts = np.searchsorted(doc, held)
                    digest[0, held] = np.add.reduceat(hashes, starts)
                    digest[1, held] = np.add.reduceat(mix(hashes ^ np.uint64(SEED)), starts)
                    for i in range(tokens):
                        lowest = np.minimum.reduceat((hashes ^ flips[i]) * factors[i], starts)
                        least[held, i] = (lowest >> np.uint64(20)).astype(np.uint32).view(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, least.size + 1, tokens, dtype=np.int32)), pa.array(least.ravel()))
                digests = [pa.array(d.view(np.int64)) for d in digest]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(n), *digests, lists], ["id", "n", "set_a", "set_b", "tokens"])

    return run


def _sets(size: int):
    """Task function: the full shingle set of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                doc, hashes = _distinct_shingles(part.column("text"), size)
                ends = np.searchsorted(doc, np.arange(part.num_rows + 1)).astype(np.int32)
                shingles = pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes.view(np.int64)))
                yield pa.RecordBatch.from_arrays([part.column("id"), shingles], ["id", "shingles"])

    return run


def _agreeing(a: str, b: str) -> Column:
    """How many minwise tokens two signatures share."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, same: n + same)


def _confirm(pairs: DataFrame, sets: DataFrame, texts: DataFrame, size: int, percent: int, tokens: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough.

    Pairs that cannot reach the similarity by their set sizes, or whose shared tokens lie six
    standard deviations below it, are dropped before the full sets are read.
    """
    share = percent / 100
    floor = tokens * (share - 6 * (share * (1 - share) / tokens) ** 0.5)
    sides = [sets.select(F.col("id").alias(x), F.col("n").alias(f"n_{x}"), F.col("tokens").alias(f"tokens_{x}")) for x in "ab"]
    likely = (
        pairs.join(sides[0], "a")
        .join(sides[1], "b")
        .where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
        .where(_agreeing("tokens_a", "tokens_b") >= floor)
        .select("a", "b", "n_a", "n_b")
    )
    likely = written(likely, "likely-pairs")
    involved = written(likely.select(F.col("a").alias("id")).union(likely.select("b")).distinct(), "involved")
    full = texts.join(broadcast_if_small(involved), "id", "left_semi").mapInArrow(_sets(size), "id bigint, shingles array<bigint>")
    full = written(full, "shingle-sets")
    both = [full.select(F.col("id").alias(x), F.col("shingles").alias(f"set_{x}")) for x in "ab"]
    common = F.size(F.array_intersect("set_a", "set_b"))
    return (
        likely.join(both[0], "a")
        .join(both[1], "b")
        .where(100 * common >= percent * (F.col("n_a") + F.col("n_b") - common))
        .select("a", "b")
    )


def _further_trees(percent: int) -> int:
    """How many more trees make pairs that must share a whole path as rarely missed as pairs that must share its start."""
    share = min(percent, 99) / 100
    return ceil(TREES * log(1 - share) / log(1 - share**DEPTH)) - TREES


def _roots(sets: DataFrame, trees: int, *carried: str) -> DataFrame:
    """The first node of each document in each tree, and the rest of its path there, beside the carried columns."""

    def root(t: Column) -> Column:
        return F.struct(F.xxhash64(t, F.element_at("tokens", t * DEPTH + 1)).alias("node"), F.slice("tokens", t * DEPTH + 2, DEPTH - 1).alias("path"))

    return sets.select("id", *carried, F.inline(F.transform(F.sequence(F.lit(0), F.lit(trees - 1)), root)))


def _labelled(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """``rows`` with the group of each id; an id without links is its own group."""
    own = labels.select("id", F.col("label").alias("given"))
    return rows.join(own, "id", "left").withColumn("label", F.coalesce("given", "id")).drop("given")


def _remaining_pairs(nodes: DataFrame) -> tuple[list[DataFrame], list[DataFrame], DataFrame | None]:
    """What may still link different groups: pairs from small nodes, and the members of nodes that stay large.

    The third result has the ids of all documents whose first node is large, if there may be any.
    """
    members = nodes.select("id", "node", "path", "label")
    pairs, large, crowded = [], [], None
    for level in range(1, DEPTH + 1):
        open_nodes = members.groupBy("node").agg(F.count("*").alias("size"), F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
        open_nodes = written(open_nodes.select("node", "size"), "open-node-sizes")
        members = written(members.join(open_nodes, "node"), "open-members")
        if members.isEmpty():
            break
        small = members.where(F.col("size") <= SMALL_NODE)
        left = small.select("node", F.col("id").alias("a"), F.col("label").alias("label_a"))
        right = small.select("node", F.col("id").alias("b"), F.col("label").alias("label_b"))
        pairs.append(left.join(right, "node").where("a > b and label_a != label_b").select("a", "b"))
        members = members.where(F.col("size") > SMALL_NODE)
        if level == 1:
            crowded = members.select("id").distinct()
        if level == DEPTH:
            large.append(members)
        else:
            members = members.drop("size").withColumn("node", F.xxhash64("node", F.element_at("path", level)))
    return pairs, large, crowded


def _links_within(percent: int):
    """Task function: all links between different groups among the documents of one block."""

    def run(block: pa.Table) -> pa.Table:
        ids, labels = block.column("id").to_numpy(), block.column("label").to_numpy()
        lists = block.column("shingles").combine_chunks()
        sizes = lists.value_lengths().to_numpy()
        doc = np.repeat(np.arange(len(ids)), sizes)
        _, which, uses = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
        # Only shingles of several documents count; each column of a slab is one of them.
        shared = uses[which] > 1
        doc, column = doc[shared], (np.cumsum(uses > 1) - 1)[which[shared]]
        order = np.argsort(column, kind="stable")
        doc, column = doc[order], column[order]
        common = np.zeros((len(ids), len(ids)), dtype=np.float32)
        for start in range(0, int(column.max(initial=-1)) + 1, BLOCK):
            a, b = np.searchsorted(column, [start, start + BLOCK])
            slab = np.zeros((len(ids), BLOCK), dtype=np.float32)
            slab[doc[a:b], column[a:b] - start] = 1
            common += slab @ slab.T
        alike = 100.0 * common >= percent * (sizes[:, None] + sizes - common.astype(np.float64))
        a, b = np.nonzero(alike & (ids[:, None] > ids) & (labels[:, None] != labels))
        return pa.table({"a": ids[a], "b": ids[b]})

    return run


def _cells(members: DataFrame) -> DataFrame:
    """Deal the members of each large node into cells, so that any two of different groups meet in one.

    The largest group of a node never meets itself: its blocks meet those of all other documents, and
    these meet each other. So a group of near copies that shares its node with a few others is hardly copied.
    """
    groups = members.groupBy("node", "label").agg(F.count("*").alias("n"))
    largest = groups.groupBy("node").agg(F.max_by("label", F.struct("n", "label")).alias("top"), F.max("n").alias("n_top"))
    dealt = members.join(written(largest, "largest-groups"), "node")
    is_top = F.col("label") == F.col("top")
    tops, others = F.ceil(F.col("n_top") / BLOCK).cast("int"), F.ceil((F.col("size") - F.col("n_top")) / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("id"), F.when(is_top, tops).otherwise(others)).cast("int")

    def cell(first: Column, second: Column) -> Column:
        return F.struct(first.alias("first"), second.alias("second"))

    # Blocks of the largest group have negative numbers.
    with_tops = F.transform(F.sequence(F.lit(1), tops), lambda t: cell(-t, own))
    with_others = F.transform(F.sequence(F.lit(0), others - 1), lambda o: cell(F.least(own, o), F.greatest(own, o)))
    cells = F.when(is_top, F.transform(F.sequence(F.lit(0), others - 1), lambda o: cell(-own - 1, o))).otherwise(F.concat(with_tops, with_others))
    return dealt.select("id", "label", "node", F.inline(cells))


def _block_links(members: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between groups within large nodes, each cut into blocks that meet pairwise."""
    involved = written(members.select("id").distinct(), "involved")
    full = texts.join(broadcast_if_small(involved), "id", "left_semi").mapInArrow(_sets(size), "id bigint, shingles array<bigint>")
    return _cells(members).join(full, "id").groupBy("node", "first", "second").applyInArrow(_links_within(percent), "a bigint, b bigint").distinct()


def near_duplicates(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 5, percent: int = 80
) -> DataFrame:
    """One row per document: ``id``, ``n_shingles`` and ``component_id``, the smallest id of its group.

    Words are runs of bytes other than blanks and the control characters 9 to 13, with A-Z in
    lower case. Two documents are linked when 100 * intersection >= percent * union.

    Defined cases: null, empty and blank texts have no shingles and are their own group; texts
    shorter than a shingle have one shingle, all their words; rows without an id are left out.
    Ids must be unique integers.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id is not null")
    tokens = TREES * DEPTH
    schema = "id bigint, n bigint, set_a bigint, set_b bigint, tokens array<int>"
    signed = written(texts.mapInArrow(_signatures(shingle, tokens), schema), "signatures")
    digest = ["n", "set_a", "set_b"]
    distinct = signed.where("n > 0").groupBy(*digest).agg(F.min("id").alias("id"), F.first("tokens").alias("tokens"))
    distinct = written(distinct, "distinct-sets")

    nodes = _roots(distinct, TREES)
    shared = nodes.groupBy("node").agg(F.min("id").alias("b"), F.max("id").alias("last")).where("b < last").select("node", "b")
    # Written, both sides of the join are plain exchanges, and Spark can split a hot node's rows.
    shared = written(shared, "shared-nodes")
    nodes = written(nodes.join(shared, "node"), "nodes")
    first_pairs = nodes.where("id > b").select(F.col("id").alias("a"), "b").distinct()
    links = written(_confirm(first_pairs, distinct, texts, shingle, percent, tokens), "links")
    labels = smallest_reachable(links)

    def joined(nodes: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame | None]:
        """All links and labels after a search of these trees, and the documents in their large nodes."""
        pairs, large, crowded = _remaining_pairs(nodes)
        more = [_confirm(reduce(DataFrame.union, pairs).distinct(), distinct, texts, shingle, percent, tokens)] if pairs else []
        more = [written(found, "links") for found in more + [_block_links(members, texts, shingle, percent) for members in large]]
        if all(found.isEmpty() for found in more):
            return links, labels, crowded
        every = reduce(DataFrame.union, more, links)
        return every, smallest_reachable(every), crowded

    links, labels, crowded = joined(_labelled(nodes, labels))
    if crowded is not None and not (crowded := written(crowded, "crowded")).isEmpty():
        trees = _further_trees(percent)
        again = texts.join(broadcast_if_small(crowded), "id", "left_semi").mapInArrow(_signatures(shingle, trees * DEPTH, SEED + 1), schema)
        # Groups are looked up once per document, not once per tree.
        again = written(_labelled(again, labels), "further-signatures")
        links, labels, _ = joined(written(_roots(again, trees, "label"), "further-nodes"))
    copies = distinct.select(*digest, F.col("id").alias("first")).join(labels.withColumnRenamed("id", "first"), "first", "left")
    return signed.join(copies.select(*digest, F.coalesce("label", "first").alias("group")), digest, "left").select(
        "id", F.col("n").alias("n_shingles"), F.coalesce("group", "id").alias("component_id")
    )
