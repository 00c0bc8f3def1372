"""How text filters interact: what each removes, misses and wastes in every order of application.

Five filters are judged independently of each other. A document is then no more than the
combination of filters that it fails, and everything about all 120 orders follows from the number
of documents of each part and combination, at most 32 for each part. No document is filtered twice.

Whether an earlier document has the same text is an existential question, so it is a left-semi join
on the text's hash, the exact text and a smaller id. Texts whose hash occurs once are left out before
any text moves, and the other side of the join holds each text once, with its smallest id: a text
with very many copies costs one comparison for each of them.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegrid.llm.tables import written
from ridegrid.operators.sizing import broadcast_if_small

# The filters by letter; the bit of each in a combination is its place here.
SHORT, REPETITIVE, LOUD, SYMBOLS, COPY = FILTERS = "ABCDE"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _bit(letter: str) -> int:
    return 1 << FILTERS.index(letter)


def _text_failures(text: Column) -> Column:
    """The filters that a text fails by itself, as bits.

    Under 50 words; fewer than 65 % distinct words; more than 5 % capitals A-Z; any of the
    characters ``#$%&*|``. An empty text fails the first only.
    """
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    n_words, n_distinct = F.size(words), F.size(F.array_distinct(words))
    n_chars = F.char_length(text)
    n_capitals = n_chars - F.char_length(F.translate(text, CAPITALS, ""))
    tests = {
        SHORT: n_words < 50,
        REPETITIVE: 100 * n_distinct < 65 * n_words,
        LOUD: 100 * n_capitals > 5 * n_chars,
        SYMBOLS: text.rlike(r"[#$%&*|]"),
    }
    return sum((F.when(fails, _bit(letter)).otherwise(0) for letter, fails in tests.items()), F.lit(0))


def later_copies(texts: DataFrame) -> DataFrame:
    """``id, hash`` of the rows of ``texts`` (``id, hash, text``) whose text a smaller id has as well."""
    repeated = texts.groupBy("hash").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most")
    repeated = written(repeated.select("hash"), "repeated-hashes")
    candidates = texts.join(broadcast_if_small(repeated), "hash", "left_semi")
    # Written, both sides of the join are plain exchanges, and Spark can split a hot text's rows.
    firsts = written(candidates.groupBy("hash", "text").agg(F.min("id").alias("first")), "first-copies")
    same = (candidates["hash"] == firsts["hash"]) & (candidates["text"] == firsts["text"]) & (firsts["first"] < candidates["id"])
    return candidates.join(firsts, same, "left_semi").select("id", "hash")


def failed_filters(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", part_column: str = "source") -> DataFrame:
    """One row per document: ``id``, ``part`` and ``failed``, the filters that it fails as bits."""
    named = documents.select(
        F.col(id_column).cast("long").alias("id"),
        F.coalesce(F.col(part_column).cast("string"), F.lit("")).alias("part"),
        F.coalesce(text_column, F.lit("")).alias("text"),
    ).withColumn("hash", F.xxhash64("text"))
    rows = written(named.select("id", "part", "hash", _text_failures(F.col("text")).alias("failed")), "text-failures")
    failures = rows.where("failed > 0").select("id", "hash", "failed").union(
        later_copies(named.select("id", "hash", "text")).select("id", "hash", F.lit(_bit(COPY)))
    )
    combined = failures.groupBy("id", "hash").agg(F.bit_or("failed").alias("_all"))
    return rows.join(combined, ["id", "hash"], "left").select("id", "part", F.coalesce("_all", "failed").alias("failed"))


def filter_orders(combinations: DataFrame) -> DataFrame:
    """What each filter does at its place in every order, from ``part, failed, n, good, toxic``.

    ``shapley`` is what a filter removes, summed over all orders: of the filters that a document
    fails, each comes first in an equal number of orders.
    """
    orders = F.explode(F.array(*[F.lit("".join(p)) for p in permutations(FILTERS)]))
    steps = combinations.withColumn("filter_order", orders).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
    place = {letter: F.instr("filter_order", letter) for letter in FILTERS}
    own = sum((F.when(at == F.col("step"), _bit(letter)).otherwise(0) for letter, at in place.items()), F.lit(0))
    earlier = sum((F.when(at < F.col("step"), _bit(letter)).otherwise(0) for letter, at in place.items()), F.lit(0))
    steps = steps.withColumns({"_own": own, "_earlier": earlier})
    fails, gone = F.col("failed").bitwiseAND(F.col("_own")) != 0, F.col("failed").bitwiseAND(F.col("_earlier")) != 0
    n_orders = F.lit(120).cast("long")

    def total(condition: Column, value: Column | str) -> Column:
        return F.sum(F.when(condition, F.col(value) if isinstance(value, str) else value).otherwise(0)).cast("long")

    return steps.groupBy("part", "filter_order", "step").agg(
        total(~fails & ~gone, "n").alias("kept"),
        total(fails & ~gone, "n").alias("removed"),
        total(fails & gone, "n").alias("redundant"),
        total(F.col("failed") == F.col("_own"), "n").alias("unique_fails"),
        total(fails & ~gone, "good").alias("good_lost"),
        total(fails & ~gone, "toxic").alias("toxic_lost"),
        total(fails, F.expr("n * 120 div bit_count(failed)")).alias("shapley"),
    )


def audit_filters(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", part_column: str = "source") -> DataFrame:
    """Per part, order of the five filters and step: documents kept, removed, missed and lost.

    ``labels`` (``doc_id, quality, toxic``) tells good and toxic documents. Every part has a row for
    each of the 120 orders and five steps, also where a filter removes nothing.

    Defined cases: a null text is empty, a null part is the empty string; rows that share an id are
    judged one by one and are no copies of each other; a row without an id is never a copy; a
    document with several labels is good, or toxic, if one of them says so. Without documents there are no rows.
    """
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("is_good"), F.max((F.col("toxic") == 1).cast("int")).alias("is_toxic")
    )
    judged = failed_filters(documents, id_column, text_column, part_column).join(marks, "id", "left")
    combinations = judged.groupBy("part", "failed").agg(
        F.count("*").alias("n"), F.coalesce(F.sum("is_good"), F.lit(0)).alias("good"), F.coalesce(F.sum("is_toxic"), F.lit(0)).alias("toxic")
    )
    return filter_orders(combinations)
