"""Document fingerprints by SimHash, and a search for fingerprints that differ in few bits.

The terms of a text are its runs of five words. Each term's 64-bit hash votes on every bit, as
often as the term occurs; the fingerprint holds the majorities. Similar texts get fingerprints that
differ in few bits. Everything runs on built-in column functions.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridegrid.llm.tables import written

TERM_WORDS = 5
BITS = 64
RADIUS = 3
# With 6 blocks, 3 differing bits leave 3 blocks untouched: 20 tables keyed by 32 bits or so.
BLOCKS = 6
_BLANKS = "[ \\t\\n\\x0B\\f\\r]+"
_TWO_COUNTERS = 0x0000000100000001


def _word_hashes(text: str) -> Column:
    return F.transform(F.filter(F.split(F.lower(text), _BLANKS), lambda w: w != ""), lambda w: F.xxhash64(w))


def _term_hashes(words: str) -> Column:
    """Hashes of all runs of five words; fewer words are one term, and no words give no term."""
    starts = F.sequence(F.lit(1), F.size(words) - (TERM_WORDS - 1))
    runs = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, TERM_WORDS)))
    return F.when(F.size(words) >= TERM_WORDS, runs).when(F.size(words) > 0, F.array(F.xxhash64(words)))


def fingerprints(texts: DataFrame, *keys: str) -> DataFrame:
    """``keys`` and ``fingerprint`` (bigint) of each row's ``text``; keys must tell the rows apart.

    Null, empty and blank texts have fingerprint 0. Rows that agree on all keys and on the text
    become one, with the fingerprint of the text.
    """
    words = texts.select(*keys, _word_hashes("text").alias("_words"))
    votes = words.select(*keys, F.explode_outer(_term_hashes("_words")).alias("_term"))
    # Each sum counts two bits at once, in the halves of a 64-bit number.
    half = BITS // 2
    sums = [
        F.coalesce(F.sum(F.shiftrightunsigned("_term", i).bitwiseAND(F.lit(_TWO_COUNTERS))), F.lit(0)).alias(f"_v{i}") for i in range(half)
    ]
    counted = votes.groupBy(*keys).agg(F.count("_term").alias("_n"), *sums)

    def majority(bit: int) -> Column:
        both = F.col(f"_v{bit % half}")
        count = F.shiftrightunsigned(both, half) if bit >= half else both.bitwiseAND(F.lit(0xFFFFFFFF))
        return F.shiftleft((count * 2 > F.col("_n")).cast("long"), bit)

    return counted.select(*keys, reduce(lambda a, b: a.bitwiseOR(b), map(majority, range(BITS))).alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """The share of bits on which two fingerprints agree."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / F.lit(float(BITS))


def _table_keys(fingerprint: str, radius: int, blocks: int) -> Column:
    """One (table, key) for each choice of blocks that may be untouched by ``radius`` changed bits."""
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    chosen = [sum(m) for m in combinations(masks, blocks - radius)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in chosen]
    return F.explode(F.array(*[F.struct(F.lit(t).alias("table"), F.col(fingerprint).bitwiseAND(F.lit(m)).alias("key")) for t, m in enumerate(signed)]))


def within_radius(queries: DataFrame, corpus: DataFrame, radius: int = RADIUS, blocks: int = BLOCKS) -> DataFrame:
    """All pairs (``fingerprint``, ``neighbour``) of different fingerprints that differ in at most ``radius`` bits.

    Both inputs have a column ``fingerprint``; repeated values count once. No pair is missed:
    changed bits lie in at most ``radius`` blocks, and some table is keyed by the others.
    """
    asked = queries.select("fingerprint").distinct().select("fingerprint", _table_keys("fingerprint", radius, blocks).alias("at"))
    held = corpus.select(F.col("fingerprint").alias("neighbour")).distinct().select("neighbour", _table_keys("neighbour", radius, blocks).alias("at"))
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("neighbour")))
    return asked.join(held, "at").where(distance.between(1, radius)).select("fingerprint", "neighbour").distinct()


def near_documents(queries: DataFrame, corpus: DataFrame, radius: int = RADIUS, blocks: int = BLOCKS) -> DataFrame:
    """Each ``id`` of ``queries`` with ``near``: how many other documents differ in at most ``radius`` bits.

    Both inputs have the columns ``id`` and ``fingerprint``, and ``corpus`` holds the queries too.
    Documents with the same fingerprint count each.
    """
    held = written(corpus.groupBy("fingerprint").agg(F.count("*").alias("documents")), "documents-by-fingerprint")
    asked = queries.select("fingerprint").distinct()
    pairs = within_radius(asked, held, radius, blocks).union(asked.select("fingerprint", F.col("fingerprint").alias("neighbour")))
    near = pairs.join(held.withColumnRenamed("fingerprint", "neighbour"), "neighbour").groupBy("fingerprint").agg(F.sum("documents").alias("near"))
    return queries.join(near, "fingerprint").select("id", (F.col("near") - 1).alias("near"))


def with_previous(documents: DataFrame) -> DataFrame:
    """Each ``id`` with ``previous``, the next smaller one; the smallest is followed by the largest.

    Ids are sorted in ranges, and only the ends of the ranges are compared with each other.
    """
    ranges = written(documents.repartitionByRange("id").withColumn("range", F.spark_partition_id()), "ordered-ids")
    ends = ranges.groupBy("range").agg(F.max("id").alias("last"))
    below = F.lag("last").over(Window.partitionBy(F.lit(0)).orderBy("range"))
    ends = ends.select("range", F.coalesce(below, F.max("last").over(Window.partitionBy(F.lit(0)))).alias("below"))
    inside = F.lag("id").over(Window.partitionBy("range").orderBy("id"))
    return ranges.withColumn("inside", inside).join(F.broadcast(ends), "range").withColumn("previous", F.coalesce("inside", "below")).drop("range", "inside", "below")
