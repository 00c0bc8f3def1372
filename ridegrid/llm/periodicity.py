"""Stretches of words that repeat periodically, found with a suffix automaton and link-cut access.

The suffixes of a growing text form paths in the tree of the automaton's suffix links. Each appended
word follows its path to the root and marks it with its own place. On the way it meets the marks of
earlier words: a segment of the path marked by an earlier place says how long the text ending there
equals the text ending here. If that is longer than the distance between both places, the words in
between repeat: the segment is a repetition with that distance as its period. A link-cut tree keeps
equally marked segments together, so that a word meets few of them (logarithmically many on average)
however deep its path is.

Most text never enters an automaton. In a stretch that repeats ``k`` times, every word occurs at least
``k`` times, so texts are first cut at all words that are rarer, and the remaining pieces again, until
nothing changes. This only takes away what cannot belong to a run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegrid.llm.words import mix, slices, words_of

REPEATS = 4
LEAST_WORDS = 6
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def suffix_tree(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Suffix links and longest lengths of a suffix automaton's states, and the state of each prefix."""
    links, lengths, follow, prefixes = [-1], [0], [{}], []
    last = 0
    for word in words:
        state = len(lengths)
        lengths.append(lengths[last] + 1)
        follow.append({})
        at = last
        while at >= 0 and word not in follow[at]:
            follow[at][word] = state
            at = links[at]
        if at < 0:
            links.append(0)
        else:
            target = follow[at][word]
            if lengths[target] == lengths[at] + 1:
                links.append(target)
            else:
                copy = state + 1
                links.append(copy)
                links.append(links[target])
                lengths.append(lengths[at] + 1)
                follow.append(follow[target].copy())
                while at >= 0 and follow[at].get(word) == target:
                    follow[at][word] = copy
                    at = links[at]
                links[target] = copy
        prefixes.append(state)
        last = state
    return links, lengths, prefixes


class MarkedPaths:
    """A link-cut tree over a fixed tree: equally marked path segments are splay trees by depth.

    A segment's mark is kept at the root of its splay tree.
    """

    def __init__(self, parents: list[int]):
        self.up = list(parents)
        self.shallow = [-1] * len(parents)
        self.deep = [-1] * len(parents)
        self.marks = [-1] * len(parents)

    def _rotate(self, x: int) -> None:
        up, shallow, deep = self.up, self.shallow, self.deep
        p = up[x]
        g = up[p]
        if g >= 0:
            if shallow[g] == p:
                shallow[g] = x
            elif deep[g] == p:
                deep[g] = x
            else:
                self.marks[x] = self.marks[p]
        else:
            self.marks[x] = self.marks[p]
        if shallow[p] == x:
            child = shallow[p] = deep[x]
            deep[x] = p
        else:
            child = deep[p] = shallow[x]
            shallow[x] = p
        if child >= 0:
            up[child] = p
        up[p], up[x] = x, g

    def _splay(self, x: int) -> None:
        up, shallow, deep = self.up, self.shallow, self.deep
        while True:
            p = up[x]
            if p < 0 or (shallow[p] != x and deep[p] != x):
                return
            g = up[p]
            if g >= 0 and (shallow[g] == p or deep[g] == p):
                self._rotate(p if (shallow[g] == p) == (shallow[p] == x) else x)
            self._rotate(x)

    def mark(self, node: int, mark: int) -> list[tuple[int, int]]:
        """Mark the path from ``node`` to the root; returns its former segments as (deepest node, mark)."""
        met = []
        at, below = node, -1
        while at >= 0:
            self._splay(at)
            met.append((at, self.marks[at]))
            if self.deep[at] >= 0:
                self.marks[self.deep[at]] = self.marks[at]
            self.deep[at] = below
            below, at = at, self.up[at]
        self._splay(node)
        self.marks[node] = mark
        return met


def find_runs(words: list[int], repeats: int = REPEATS, least_words: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """All runs (start, length, smallest period) that hold their period at least ``repeats`` times.

    A run cannot be extended on either side without breaking its period.
    """
    links, lengths, prefixes = suffix_tree(words)
    paths = MarkedPaths(links)
    runs, known_to = [], {}
    for here, state in enumerate(prefixes):
        for node, before in paths.mark(state, here):
            period = here - before
            if before < 0 or lengths[node] < (repeats - 1) * period or known_to.get(period, -1) >= here:
                continue
            start, end = before - lengths[node] + 1, here + 1
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            known_to[period] = end - 1
            if end - start >= least_words:
                runs.append((start, end - start, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _repetitive_pieces(text: np.ndarray, hashes: np.ndarray, repeats: int, least_words: int) -> Iterator[np.ndarray]:
    """Places of the words of each piece that may hold a run; ``text`` numbers the text of each word."""
    places, piece = np.arange(len(text)), text
    while len(places):
        _, which, uses = np.unique(mix(hashes[places] ^ (piece.astype(np.uint64) * _GOLDEN)), return_inverse=True, return_counts=True)
        frequent = uses[which] >= repeats
        starts = np.ones(len(places), dtype=bool)
        starts[1:] = (piece[1:] != piece[:-1]) | ~frequent[:-1]
        places, new_piece = places[frequent], np.cumsum(starts)[frequent]
        long_enough = np.bincount(new_piece, minlength=1)[new_piece] >= least_words
        done = frequent.all() and long_enough.all()
        places, piece = places[long_enough], new_piece[long_enough]
        if done:
            yield from np.split(places, np.flatnonzero(np.diff(piece)) + 1)
            return


def _find(repeats: int, least_words: int):
    """Task function: the runs of each text and its words without the repetitions."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_text"):
                words = words_of(part.column("_text"))
                bounds = words.bounds()
                found: list[list[dict]] = [[] for _ in range(part.num_rows)]
                repeated = np.zeros(len(words.doc) + 1, dtype=np.int64)
                for places in _repetitive_pieces(words.doc, words.hashes, repeats, least_words):
                    _, numbers = np.unique(words.hashes[places], return_inverse=True)
                    row = words.doc[places[0]]
                    for start, length, period in find_runs(numbers.tolist(), repeats, least_words):
                        first = int(places[0]) + start
                        found[row].append({"start": first - int(bounds[row]), "length": length, "period": period})
                        repeated[first + period] += 1
                        repeated[first + length] -= 1
                dropped = np.cumsum(repeated)[:-1] > 0
                kept = []
                for i, text in enumerate(part.column("_text").cast(pa.binary()).to_pylist()):
                    own = (text or b"").split()
                    if found[i]:
                        own = [w for w, out in zip(own, dropped[bounds[i] : bounds[i + 1]]) if not out]
                    kept.append(b" ".join(own))
                at = part.schema.get_field_index("_text")
                columns = [pa.array(kept, pa.binary()).cast(pa.string()) if i == at else part.column(i) for i in range(part.num_columns)]
                runs = pa.array(found, pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])))
                yield pa.RecordBatch.from_arrays([*columns, pa.array(np.diff(bounds)), runs], [*part.schema.names, "_n_words", "_runs"])

    return run


def collapse_runs(documents: DataFrame, text_column: str = "text", repeats: int = REPEATS, least_words: int = LEAST_WORDS) -> DataFrame:
    """All rows and columns of ``documents``, with the repetitions of every periodic run cut from ``text``.

    A run is a stretch of at least ``least_words`` consecutive words that holds its smallest period at
    least ``repeats`` times and that no neighbouring word continues. Of each run the first period stays;
    a word that lies in the repeated part of any run goes. Kept words are joined by one blank. Words are
    runs of bytes other than blanks and the control characters 9 to 13. Added columns: ``_n_words``
    (before) and ``_runs``, an array of ``start``, ``length`` and ``period`` in words, by start and period.

    Defined cases: a null or empty text has no words, no runs and becomes empty. Rows are independent,
    so repeated rows and missing ids do no harm. A column named ``_text`` is dropped. Memory grows with the longest repetitive stretch of one text,
    by about 1 KB for each of its words, and not with texts that do not repeat.
    """
    others = [F.col(f"`{name}`") for name in documents.columns if name not in (text_column, "_text")]
    named = documents.select(*others, F.col(text_column).alias("_text"))
    schema = ", ".join(f"`{name}` {kind}" for name, kind in named.dtypes)
    found = named.mapInArrow(_find(repeats, least_words), f"{schema}, _n_words bigint, _runs array<struct<start:bigint,length:bigint,period:bigint>>")
    return found.withColumnRenamed("_text", text_column)


def most_repeated(runs: Column | str) -> Column:
    """The run with the greatest length for its period; the first of several. NULL without runs."""

    def better(best: Column, run: Column) -> Column:
        # Compared as whole numbers: length / period would round.
        return F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)

    return F.aggregate(runs, F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>"), better)
