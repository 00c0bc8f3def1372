"""Words of whole Arrow text columns as numpy arrays, with 64-bit hashes of words and word runs.

A word is a run of bytes other than the blank and the control characters 9 to 13. Everything is
computed for many documents at once; no Python loop runs over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Documents are taken together up to this many bytes; a longer one is taken alone.
SLICE_BYTES = 1 << 20

_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

# Odd multipliers of the polynomial hashes over bytes and over words.
BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD1342543DE82EF95
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept between calls."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        factors = np.full(max(n, 1 << 16), base % 2**64, dtype=np.uint64)
        factors[0] = 1
        have = _powers[base] = np.cumprod(factors, dtype=np.uint64)
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Polynomial hash of values[start:end] for each pair, from one running sum."""
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _powers_of(base, len(values)), dtype=np.uint64, out=total[1:])
    back = _powers_of(pow(base, -1, 2**64), len(values) + 1)
    return mix((total[ends] - total[starts]) * back[starts])


@dataclass
class Words:
    """The words of consecutive documents: byte spans, document index and hash of each word."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    doc: np.ndarray
    hashes: np.ndarray
    n_docs: int

    def bounds(self) -> np.ndarray:
        """First word of each document, and the number of words at the end."""
        return np.searchsorted(self.doc, np.arange(self.n_docs + 1))

    def hash_spans(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the words first to end - 1, for each pair."""
        return run_hashes(self.hashes, first, end, _WORD_BASE)

    def runs(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``n`` consecutive words within one document."""
        last = len(self.doc) - n + 1
        if last <= 0:
            return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64)
        at = np.flatnonzero(self.doc[:last] == self.doc[n - 1 :])
        return at, self.hash_spans(at, at + n)


def words_of(texts: pa.Array, lower: bool = False) -> Words:
    """Words of an Arrow string array; null texts have none. ``lower`` folds A-Z to a-z first."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]] if data else np.empty(0, dtype=np.uint8)
    offsets = offsets - offsets[0]
    if lower:
        data = _LOWER[data]
    inside = np.concatenate(([False], _IS_WORD[data], [False]))
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
    doc = np.searchsorted(offsets, starts, side="right") - 1
    hashes = run_hashes(data.astype(np.uint64) + np.uint64(1), starts, ends, BYTE_BASE)
    return Words(data, starts, ends, doc, hashes, len(texts))


def slices(batch: pa.RecordBatch, text: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold at most ``max_bytes`` together."""
    sizes = np.asarray(pc.binary_length(batch.column(text)).fill_null(0), dtype=np.int64)
    start, held = 0, 0
    for i, size in enumerate(sizes):
        if held and held + size > max_bytes:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += size
    if start < len(sizes):
        yield batch.slice(start)
