"""Remove passages that an earlier document already holds.

A passage is a run of ``window`` consecutive words. Every word covered by such a run is removed
when the same run also starts in a document with a smaller id. The work is linear in the text:

0. Later copies of a whole text lose everything; only the first copy goes on.
1. Each document gives a sparse set of short phrases, chosen so that equal runs always give the
   same phrase (the smallest phrase hash within the run).
2. Phrases of a single document cannot belong to a shared run and are dropped. The others are
   confirmed as recurring, and each document is told which of them it holds.
3. Documents stream through Aho-Corasick automata in shards: an automaton holds the recurring
   phrases of one batch of documents, and finds every place where one occurs. Only runs chosen
   by those places are compared across documents, by a 64-bit hash.
4. Each document drops the runs whose first holder has a smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegrid.llm.tables import written
from ridegrid.llm.words import slices, words_of
from ridegrid.operators.sizing import broadcast_if_small

WINDOW = 50
PHRASE = 8


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` values, by doubling."""
    best, have = values, 1
    while have < width:
        step = min(have, width - have)
        best = np.minimum(best[:-step], best[step:])
        have += step
    return best


def _phrases(window: int, phrase: int):
    """Task function: the chosen phrases of each document, as (key, doc, phrase)."""
    span = window - phrase + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = words_of(part.column("text"))
                at, hashes = words.runs(phrase)
                if len(at) < span:
                    continue
                least = _sliding_min(hashes, span)
                whole = words.doc[at[: len(least)]] == words.doc[at[span - 1 :]]
                new = whole.copy()
                new[1:] &= (least[1:] != least[:-1]) | ~whole[:-1]
                first = np.flatnonzero(new)
                chosen = first + np.argmin(hashes[first[:, None] + np.arange(span)], axis=1)
                # Neighbouring runs of one document often choose the same place.
                chosen = np.unique(chosen)
                raw = words.data.tobytes()
                begin, end = words.starts[at[chosen]], words.ends[at[chosen] + phrase - 1]
                text = [b" ".join(raw[a:b].split()).decode("utf-8", "replace") for a, b in zip(begin, end)]
                ids = part.column("id").take(pa.array(words.doc[at[chosen]]))
                yield pa.RecordBatch.from_arrays([pa.array(hashes[chosen].view(np.int64)), ids, pa.array(text, pa.string())], ["key", "id", "phrase"])

    return run


def _windows(id_column: str, text_column: str, window: int, phrase: int):
    """Task function: hashes of the runs that hold a recurring phrase, as (id, window)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.and_not(pc.is_valid(batch.column("_phrases")), pc.is_valid(batch.column("_copy"))))
            for part in slices(batch, text_column):
                automaton = ahocorasick.Automaton()
                for text in set(part.column("_phrases").flatten().to_pylist()):
                    automaton.add_word(f" {text} ", len(text) + 1)
                automaton.make_automaton()
                words = words_of(part.column(text_column))
                places = []
                for first, text in zip(words.bounds(), part.column(text_column).cast(pa.binary()).to_pylist()):
                    own = [w.decode("utf-8", "replace") for w in (text or b"").split()]
                    blanks = np.cumsum([0, *(len(w) + 1 for w in own)])
                    found = np.fromiter((end - size for end, size in automaton.iter(f" {' '.join(own)} ")), dtype=np.int64)
                    places.append(first + np.searchsorted(blanks, found))
                # A run that other documents share has a recurring phrase as its chosen one.
                at, hashes = words.runs(phrase)
                recurring = hashes[np.searchsorted(at, np.concatenate(places))]
                least = _sliding_min(hashes, window - phrase + 1) if len(at) > window - phrase else hashes[:0]
                starts, hashes = words.runs(window)
                near = np.isin(least[np.searchsorted(at, starts)], recurring)
                at = starts
                ids = part.column(id_column).take(pa.array(words.doc[at[near]]))
                yield pa.RecordBatch.from_arrays([ids, pa.array(hashes[near].view(np.int64))], ["id", "window"])

    return run


def _removed(text_column: str, window: int, keep_blanks: bool):
    """Task function: replace the text by its kept words and count words before and after."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_column):
                texts = part.column(text_column).cast(pa.binary()).to_pylist()
                held = [(t or b"").split() for t in texts]
                removed = np.zeros(len(texts), dtype=np.int64)
                rows = np.flatnonzero(pc.is_valid(part.column("_windows")).to_numpy(zero_copy_only=False))
                if len(rows):
                    some = part.take(pa.array(rows))
                    words = words_of(some.column(text_column))
                    at, hashes = words.runs(window)
                    cuts, bounds = some.column("_windows"), words.bounds()
                    covered = np.zeros(len(words.doc) + 1, dtype=np.int64)
                    where = words.doc[at]
                    for i in range(len(rows)):
                        a, b = np.searchsorted(where, [i, i + 1])
                        hit = at[a:b][np.isin(hashes[a:b].view(np.int64), cuts[i].values.to_numpy())]
                        covered[hit] += 1
                        covered[hit + window] -= 1
                    gone = np.cumsum(covered)[:-1] > 0
                    for i, row in enumerate(rows):
                        own = gone[bounds[i] : bounds[i + 1]]
                        removed[row] = own.sum()
                        held[row] = [w for w, out in zip(held[row], own) if not out]
                for row in np.flatnonzero(pc.is_valid(part.column("_copy")).to_numpy(zero_copy_only=False)):
                    if len(held[row]) >= window:
                        removed[row], held[row] = len(held[row]), []
                counts = np.array([len(h) for h in held], dtype=np.int64) + removed
                kept = [t if keep_blanks and not cut else b" ".join(h) for t, h, cut in zip(texts, held, removed)]
                kept = pa.array(kept, pa.binary()).cast(pa.string())
                at = part.schema.get_field_index(text_column)
                columns = [kept if i == at else part.column(i) for i in range(part.num_columns - 2)]
                names = part.schema.names[:-2]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(counts), pa.array(removed)], [*names, "_n_words", "_n_removed"])

    return run


def _later_copies(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Ids of the documents whose whole text has a smaller id as well, as ``_copy``."""
    digests = [F.xxhash64(text_column).alias("a"), F.xxhash64(F.lit(1), text_column).alias("b")]
    texts = documents.where(F.col(text_column).isNotNull()).select(F.col(id_column).alias("_copy"), *digests)
    firsts = texts.groupBy("a", "b").agg(F.min("_copy").alias("first"), F.max("_copy").alias("last")).where("first < last")
    return written(texts.join(firsts, ["a", "b"]).where("_copy > first").select("_copy").distinct(), "later-copies")


def remove_repeats(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    window: int = WINDOW,
    phrase: int = PHRASE,
    keep_blanks: bool = False,
) -> DataFrame:
    """All rows and columns of ``documents``, with ``text`` cut down to its kept words.

    Words are runs of bytes other than blanks and the control characters 9 to 13; the kept ones
    are joined by one blank; with ``keep_blanks``, texts that lose nothing stay as they are. Two columns are added: ``_n_words`` and ``_n_removed``.

    Defined cases: a null or empty text has no words and becomes empty; texts shorter than the
    window stay whole; runs repeated only within one document stay; a row without an id neither
    loses words nor counts as a holder; rows that share an id never remove each other's words.
    Any other columns are carried along.
    """
    id_type, schema = dict(documents.dtypes)[id_column], ", ".join(f"`{name}` {kind}" for name, kind in documents.dtypes)
    documents = documents.join(broadcast_if_small(_later_copies(documents, id_column, text_column)), F.col(id_column) == F.col("_copy"), "left")
    named = documents.where(F.col(id_column).isNotNull() & F.col("_copy").isNull()).select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    chosen = named.mapInArrow(_phrases(window, phrase), f"key bigint, id {id_type}, phrase string")
    chosen = written(chosen, "phrases")
    recurring = (
        chosen.groupBy("key")
        .agg(F.min("id").alias("least"), F.max("id").alias("most"), F.first("phrase").alias("phrase"))
        .where("least < most")
        .select("key", "phrase")
    )
    # Written, both sides of a join are plain exchanges, and Spark can split a hot key's rows.
    recurring = written(recurring, "recurring-phrases")
    held = chosen.select("key", "id").join(recurring, "key").groupBy("id").agg(F.collect_set("phrase").alias("_phrases"))

    def beside(found: DataFrame) -> DataFrame:
        # Both uses send the documents through the same exchange, which Spark then runs once.
        return documents.join(found.withColumnRenamed("id", "_id"), F.col(id_column) == F.col("_id"), "left").drop("_id")

    windows = beside(held).mapInArrow(_windows(id_column, text_column, window, phrase), f"id {id_type}, window bigint")
    windows = written(windows, "windows")
    first = windows.groupBy("window").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most")
    first = written(first, "recurring-windows")
    repeated = windows.join(first, "window").where("id > least").groupBy("id").agg(F.collect_set("window").alias("_windows"))
    return beside(repeated).mapInArrow(_removed(text_column, window, keep_blanks), f"{schema}, _n_words bigint, _n_removed bigint")
