"""Harmonic packing of tokenized documents into sequences of a fixed length.

Documents are tokenized and cut into pieces whose lengths lie just below a whole fraction of the
sequence length. A piece of length n belongs to class k = floor(length / n), and k pieces of one
class always fit one sequence, so every sequence of a class takes exactly k pieces: which sequence
a piece joins follows from its rank in the class alone, and workers never wait for each other.
Only the last, incomplete sequence of each class is left over. Those pieces are few whatever the
input (fewer than k for each class), and are packed together, longest first.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridegrid.llm.tables import running_total, written
from ridegrid.llm.words import slices

SEQUENCE = 4096
# A piece may fall short of its class's share by this part of it; otherwise it is cut once more.
SLACK = 1 / 32
# Distinct words and parts of words whose token ids a worker remembers.
REMEMBERED = 400_000
ROWS_PER_CELL = 100_000


# Where the tokenizer cuts words in lower case: endings after an apostrophe, letters, single digits, other
# signs. Words are joined by zeros.
_PARTS = regex.compile(r"\0|'(?:s|t|re|ve|m|ll|d)|\p{L}+|\p{N}|[^\s\p{L}\p{N}\0]+")
# Byte-level models write every byte as a visible character: most printable ones as themselves, the others from 256 on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_AS_CHARACTERS = {byte: 256 + i for i, byte in enumerate(b for b in range(256) if b not in _VISIBLE)}
# Stands between words among token ids, which are smaller.
_BETWEEN = b"\xff" * 4


def _forget(known: dict) -> None:
    """Beyond the limit, drop the older half."""
    if len(known) > REMEMBERED:
        for key in list(islice(known, len(known) - REMEMBERED // 2)):
            del known[key]


class WordTokenizer:
    """Token ids of whole texts, for tokenizers that cut words by ``_PARTS`` and never join tokens across them.

    Texts hold many distinct words, but these share most of their parts. So words are remembered, and
    the parts of new words as well; only new parts reach the tokenizer's model.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._words: dict[bytes, bytes] = {}
        self._parts: dict[str, bytes] = {}

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Token ids of words without zeros and special tokens."""
        text = b"\0".join(words).decode("utf-8", "replace")
        if not text.isascii():
            text = self._tokenizer.normalizer.normalize_str(text)
        parts = _PARTS.findall(text)
        known, tokenize = self._parts, self._tokenizer.model.tokenize
        ids = {part: known.get(part) for part in set(parts)}
        for part in [part for part, own in ids.items() if own is None]:
            visible = part if part.isascii() and part.isprintable() else part.encode().decode("latin-1").translate(_AS_CHARACTERS)
            ids[part] = known[part] = array("I", [token.id for token in tokenize(visible)]).tobytes()
        _forget(known)
        ids["\0"] = _BETWEEN
        return b"".join(map(ids.__getitem__, parts)).split(_BETWEEN)

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        """Little-endian 32-bit ids of each text."""
        # The vocabulary is lower case; only the names of special tokens must keep their case.
        split = [((t or b"") if b"<|" in (t or b"") else (t or b"").lower()).split() for t in texts]
        distinct = set().union(*split)
        new = distinct.difference(self._words)
        whole = [word for word in new if b"<|" in word or b"\0" in word]
        new = list(new.difference(whole))
        known = self._words
        known.update(zip(new, self._encode_words(new)) if new else ())
        for word in whole:
            known[word] = array("I", self._tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids).tobytes()
        result = [b"".join(map(known.__getitem__, words)) for words in split]
        _forget(known)
        return result


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def piece_lengths(n: int, sequence: int = SEQUENCE) -> list[int]:
    """Cut ``n`` tokens into pieces that fill whole fractions of a sequence up to the slack."""
    lengths = [sequence] * (n // sequence)
    rest = n % sequence
    while rest:
        per_sequence = sequence // rest
        share = sequence // per_sequence
        if share - rest > SLACK * share:
            share = sequence // (per_sequence + 1)
        lengths.append(min(rest, share))
        rest -= lengths[-1]
    return lengths


def _pieces(tokenizer_path: str, end_id: int, sequence: int):
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_path)
        lengths = lru_cache(maxsize=sequence)(lambda rest: piece_lengths(rest, sequence))
        for batch in batches:
            for part in slices(batch, "text"):
                rows, starts, sizes, totals, ids = [], [], [], [], []
                for i, own in enumerate(tokenizer.encode(part.column("text").cast(pa.binary()).to_pylist())):
                    own += end
                    total, start = len(own) // 4, 0
                    for size in [sequence] * (total // sequence) + lengths(total % sequence):
                        rows.append(i)
                        starts.append(start)
                        sizes.append(size)
                        totals.append(total)
                        ids.append(own[4 * start : 4 * (start + size)])
                        start += size
                counts = [pa.array(x, pa.int64()) for x in (starts, sizes, totals)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(rows, pa.int64())), *counts, pa.array(ids, pa.binary())], ["id", "start", "length", "doc_tokens", "ids"]
                )

    return run


def token_pieces(
    documents: DataFrame, tokenizer_path: str, end_id: int, id_column: str = "doc_id", text_column: str = "text", sequence: int = SEQUENCE
) -> DataFrame:
    """Tokenize documents, close each with ``end_id`` and cut them into pieces.

    Returns ``id``, ``start`` (tokens of the document before the piece), ``length``,
    ``doc_tokens`` and ``ids`` (little-endian 32-bit). A null or empty text is its end id alone.
    """
    kind = dict(documents.dtypes)[id_column]
    named = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = f"id {kind}, start bigint, length bigint, doc_tokens bigint, ids binary"
    return named.mapInArrow(_pieces(tokenizer_path, end_id, sequence), schema)


def _longest_first(sequence: int):
    """Pack the few left-over pieces: each into the fullest sequence that still has room."""

    def run(pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["length", "_rank"], ascending=[False, True])
        room = np.empty(0, dtype=np.int64)
        chosen, offsets = [], []
        for length in pieces["length"]:
            left = np.where(room >= length, room, sequence + 1)
            best = int(left.argmin()) if len(left) else 0
            if not len(left) or left[best] > sequence:
                best = len(room)
                room = np.append(room, sequence)
            chosen.append(best)
            offsets.append(sequence - room[best])
            room[best] -= length
        return pieces[["_per", "_rank"]].assign(_place=chosen, offset=offsets)

    return run


def pack(pieces: DataFrame, sequence: int = SEQUENCE) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there; other columns are carried along.

    ``pieces`` needs ``id``, ``start`` and ``length`` (1 to ``sequence``). Repeated rows are packed
    as often as they occur.
    """
    pieces = written(pieces, "pieces")
    cells = max(1, pieces.count() // ROWS_PER_CELL)
    classed = pieces.select(
        "*",
        F.expr(f"{sequence} div length").alias("_per"),
        F.pmod(F.xxhash64("id", "start"), F.lit(cells)).alias("_cell"),
        F.lit(1).alias("_one"),
    )
    ranked = running_total(classed, ["_per"], "_cell", ["id", "start"], "_one", "_rank")
    # One row for each class: there are at most twice the square root of the sequence length.
    sizes = classed.groupBy("_per").agg(F.expr("count(*) div _per").alias("_full"))
    earlier = Window.orderBy("_per").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(
        "*",
        F.coalesce(F.sum("_full").over(earlier), F.lit(0)).alias("_first"),
        F.sum("_full").over(Window.partitionBy(F.lit(0))).alias("_after"),
    )
    ranked = ranked.join(F.broadcast(sizes), "_per").withColumn("_bin", F.expr("_rank div _per"))
    ranked = written(ranked, "ranked-pieces")

    inside = Window.partitionBy("_per", "_bin").orderBy("_rank").rowsBetween(Window.unboundedPreceding, -1)
    full = ranked.where("_bin < _full").select(
        *pieces.columns,
        (F.col("_first") + F.col("_bin")).cast("long").alias("sequence_id"),
        F.coalesce(F.sum("length").over(inside), F.lit(0)).cast("long").alias("offset"),
    )
    left_over = ranked.where("_bin >= _full")
    placed = (
        left_over.select("_per", "_rank", "length")
        .groupBy()
        .applyInPandas(_longest_first(sequence), "_per bigint, _rank bigint, _place bigint, offset bigint")
    )
    rest = left_over.join(F.broadcast(placed), ["_per", "_rank"])
    return full.union(rest.select(*pieces.columns, (F.col("_after") + F.col("_place")).alias("sequence_id"), "offset"))
