"""Language identification by unigram pieces, summed over all segmentations.

The pieces are those of a fixed public vocabulary. Each language has its own probability for every
piece. The probability of a word is the sum over all ways to build it from pieces, which a forward
pass finds in one sweep; a text is as probable as the product of its words. White space always
ends a piece, so each distinct word is computed once and remembered.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegrid.llm.words import BYTE_BASE, run_hashes, slices, words_of

# The model is fitted on at most this many texts of each language, taken by a hash of the id.
TEXTS_PER_LANGUAGE = 1500
# Probabilities of longer runs of letters are rescaled every so many letters, or they would vanish.
PART = 32
SMOOTHING = 0.1
REMEMBERED_WORDS = 500_000
_WORD_START = "▁"


def letters_only(texts: pa.Array) -> pa.Array:
    """Lower-case letters, with one blank for everything between them."""
    return pc.utf8_lower(pc.replace_substring_regex(texts.fill_null(""), r"\P{L}+", " "))


def vocabulary(model_path: str) -> dict[str, int]:
    """The vocabulary's pieces that consist of lower-case letters, numbered."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_path)
    pieces = (model.id_to_piece(i).lower() for i in range(model.get_piece_size()))
    kept = dict.fromkeys(p for p in pieces if p.replace(_WORD_START, "", 1).isalpha() or p == _WORD_START)
    return {piece: i for i, piece in enumerate(kept)}


def _count(model_path: str):
    """Task function: how often each language uses each piece, by the vocabulary's own segmentation."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        model, known = SentencePieceProcessor(model_file=model_path), vocabulary(model_path)
        seen: dict[str, Counter] = {}
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), letters_only(batch.column("text")).to_pylist()):
                seen.setdefault(lang, Counter()).update(model.encode(text, out_type=str, num_threads=1))
        rows = [(lang, known[p], n) for lang, counts in seen.items() for p, n in counts.items() if p in known]
        langs, pieces, counts = zip(*rows) if rows else ((), (), ())
        columns = [pa.array(langs, pa.string()), pa.array(pieces, pa.int64()), pa.array(counts, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "piece", "uses"])

    return run


class PieceIndex:
    """Finds the pieces within many words at once, by the hashes of their letters."""

    def __init__(self, pieces: list[str]):
        letters, ends = _letters(pieces)
        hashes = run_hashes(letters, ends[:-1], ends[1:], BYTE_BASE)
        self._order = np.argsort(hashes)
        self._hashes = hashes[self._order]
        # Most runs of letters are no piece; their first bits tell nearly all of them apart.
        self._maybe = np.zeros(1 << 20, dtype=bool)
        self._maybe[hashes >> np.uint64(44)] = True
        self.lengths = np.unique(np.diff(ends)).tolist()

    def find(self, letters: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Which of the runs of ``length`` letters at ``starts`` are pieces, and the numbers of these."""
        hashes = run_hashes(letters, starts, starts + length, BYTE_BASE)
        hit = np.flatnonzero(self._maybe[hashes >> np.uint64(44)])
        at = np.minimum(np.searchsorted(self._hashes, hashes[hit]), len(self._hashes) - 1)
        same = self._hashes[at] == hashes[hit]
        return hit[same], self._order[at[same]]


def _letters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words in a row, each plus one, and the places between the words."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32).astype(np.uint64) + np.uint64(1)
    return letters, np.cumsum([0, *map(len, words)])


@dataclass
class PieceModel:
    """Piece probabilities by language, and the word scores computed so far."""

    languages: list[str]
    pieces: dict[str, int]
    probability: np.ndarray  # piece x language; the last row is for an unknown letter
    _slots: dict[int, int] = field(default_factory=dict)
    _scores: np.ndarray | None = None
    _index: PieceIndex | None = None

    def __getstate__(self):
        return {**self.__dict__, "_slots": {}, "_scores": None, "_index": None}

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log probability of each word in each language, for words of about ``PART`` letters at most."""
        if self._index is None:
            self._index = PieceIndex(list(self.pieces))
        letters, bounds = _letters([_WORD_START + w for w in words])
        sizes = np.diff(bounds)
        word = np.repeat(np.arange(len(words)), sizes)
        place = np.arange(len(letters)) - bounds[word]
        left = sizes[word] - place
        hits = []
        for length in {1, *self._index.lengths}:
            starts = np.flatnonzero(left >= length)
            which, piece = self._index.find(letters, starts, length)
            if length == 1:
                known = np.full(len(starts), len(self.pieces))
                known[which] = piece
                which, piece = np.arange(len(starts)), known
            hits.append((starts[which], np.full(len(which), length), piece))
        starts, lengths, piece = map(np.concatenate, zip(*hits))
        # Each word has one more row than letters: the sums over all ways to reach that place.
        rows = starts + word[starts]
        forward = np.zeros((len(letters) + len(words), len(self.languages)))
        forward[bounds[:-1] + np.arange(len(words))] = 1
        # Pieces of one length that end at the same place of their words lie in different words.
        step = (place[starts] + lengths) * (max(self._index.lengths) + 1) + lengths
        order = np.argsort(step.astype(np.uint16) if step.max() < 1 << 16 else step, kind="stable")
        for own in np.split(order, np.flatnonzero(np.diff(step[order])) + 1):
            forward[rows[own] + lengths[own]] += forward[rows[own]] * self.probability[piece[own]]
        return np.log(forward[bounds[1:] + np.arange(len(words))])

    def long_word_score(self, word: str) -> np.ndarray:
        """Log probability in each language of a word of any length."""
        word = _WORD_START + word
        limit, unknown = max(map(len, self.pieces), default=1), len(self.pieces)
        # The sums for the last ``limit`` ends, each at its end modulo ``limit``.
        forward = np.zeros((limit, len(self.languages)))
        forward[0] = 1
        scale = np.zeros(len(self.languages))
        for end in range(1, len(word) + 1):
            starts, own = [], []
            for start in range(max(0, end - limit), end):
                piece = self.pieces.get(word[start:end], unknown if start == end - 1 else -1)
                if piece >= 0:
                    starts.append(start % limit)
                    own.append(piece)
            latest = (forward[starts] * self.probability[own]).sum(axis=0)
            forward[end % limit] = latest
            if end % PART == 0:
                scale += np.log(latest)
                forward /= latest
        return scale + np.log(forward[len(word) % limit])

    def text_scores(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Log probability of each text in each language, and its number of words."""
        words = words_of(letters_only(texts))
        distinct, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        if self._scores is None or len(self._slots) + len(distinct) > len(self._scores):
            self._slots, self._scores = {}, np.empty((max(REMEMBERED_WORDS, len(distinct)), len(self.languages)))
        new = [i for i, h in enumerate(distinct.tolist()) if h not in self._slots]
        raw = words.data.tobytes()
        own = [raw[words.starts[first[i]] : words.ends[first[i]]].decode() for i in new]
        if own:
            begin = len(self._slots)
            long = np.array([len(w) > PART for w in own])
            scores = np.empty((len(own), len(self.languages)))
            if not long.all():
                scores[~long] = self.word_scores([w for w in own if len(w) <= PART])
            for i in np.flatnonzero(long):
                scores[i] = self.long_word_score(own[i])
            self._scores[begin : begin + len(new)] = scores
            self._slots.update(zip(distinct[new].tolist(), range(begin, begin + len(new))))
        slots = np.array([self._slots[h] for h in distinct.tolist()], dtype=np.int64)
        scores = self._scores[slots[which]] if len(which) else np.empty((0, len(self.languages)))
        total = np.zeros((len(texts), len(self.languages)))
        for k in range(len(self.languages)):
            total[:, k] = np.bincount(words.doc, weights=scores[:, k], minlength=len(texts))
        return total, np.bincount(words.doc, minlength=len(texts))


def fit(training: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang") -> PieceModel:
    """Learn piece probabilities from labelled texts; rows without a text or language teach nothing."""
    rows = training.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(lang_column).alias("lang"))
    rows = rows.where("text is not null and lang is not null")
    sizes = rows.groupBy("lang").agg((F.lit(TEXTS_PER_LANGUAGE) / F.count("*")).alias("share"))
    drawn = rows.join(F.broadcast(sizes), "lang").where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < F.col("share") * 1_000_000)
    counts = drawn.select("lang", "text").mapInArrow(_count(model_path), "lang string, piece bigint, uses bigint")
    # At most one row for each language and piece of the vocabulary.
    found = counts.groupBy("lang", "piece").agg(F.sum("uses").alias("uses")).collect()
    pieces = vocabulary(model_path)
    languages = sorted({r["lang"] for r in found})
    uses = np.full((len(pieces) + 1, len(languages)), SMOOTHING)
    for r in found:
        uses[r["piece"], languages.index(r["lang"])] += r["uses"]
    return PieceModel(languages, pieces, uses / uses.sum(axis=0))


_latest: dict[bytes, PieceModel] = {}


def _with_known_words(model: PieceModel) -> PieceModel:
    """The same model as this process used last, if it did: it remembers the words of earlier tasks."""
    key = sha256(repr(model.languages).encode() + model.probability.tobytes()).digest()
    if key not in _latest:
        _latest.clear()
        _latest[key] = model
    return _latest[key]


def _identify(given: PieceModel, text_column: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _with_known_words(given)
        for batch in batches:
            for part in slices(batch, text_column):
                total, n_words = model.text_scores(part.column(text_column))
                if model.languages:
                    share = np.exp(total - total.max(axis=1, keepdims=True))
                    share /= share.sum(axis=1, keepdims=True)
                    best = share.argmax(axis=1)
                    known = n_words > 0
                    names = [model.languages[b] if k else "und" for b, k in zip(best, known)]
                    score = np.where(known, share[np.arange(len(best)), best], 0.0)
                else:
                    names, score = ["und"] * part.num_rows, np.zeros(part.num_rows)
                columns = [*part.columns, pa.array(names, pa.string()), pa.array(score)]
                yield pa.RecordBatch.from_arrays(columns, [*part.schema.names, "_lang", "_score"])

    return run


def identify(documents: DataFrame, model: PieceModel, text_column: str = "text") -> DataFrame:
    """``documents`` with ``_lang`` and ``_score``, the probability of that language among those learned.

    A null text, or one without a letter, is ``und`` with score 0; so is every text if no
    language was learned. All columns are carried along.
    """
    schema = ", ".join(f"`{name}` {kind}" for name, kind in documents.dtypes)
    return documents.mapInArrow(_identify(model, text_column), f"{schema}, _lang string, _score double")
