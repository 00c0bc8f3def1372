"""Text quality from a small convolutional network over bytes, trained and applied in numpy.

A document is cut into chunks that overlap by one filter width, so that together they cover every
byte. Learned filters slide over each chunk, the strongest answer of each filter is kept, and the
mean over all chunks gives one probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegrid.llm.words import slices

WIDTH = 6
FILTERS = 12
CHUNK = 512
# The network is fitted on a bounded sample: this many labelled texts of at most this many bytes.
TRAINING_TEXTS = 4000
TRAINING_BYTES = 16384
STEPS = 800
TEXTS_PER_STEP = 32
SEED = 7


def cut(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All chunks of all texts: zero-padded bytes, the positions that count, and the text's index.

    An empty text has one chunk of padding.
    """
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    per_text = np.maximum(1, -(-sizes // CHUNK))
    owner = np.repeat(np.arange(len(texts)), per_text)
    begin = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    first = np.concatenate(([0], np.cumsum(per_text)[:-1]))
    start = (np.arange(len(owner)) - first[owner]) * CHUNK
    left = sizes[owner] - start
    data = np.frombuffer(b"".join(texts) + bytes(CHUNK + WIDTH), dtype=np.uint8)
    chunks = np.lib.stride_tricks.sliding_window_view(data, CHUNK + WIDTH - 1)[begin[owner] + start]
    chunks = chunks * (np.arange(CHUNK + WIDTH - 1) < left[:, None])
    return chunks, np.clip(left, 1, CHUNK), owner


@dataclass
class ByteNetwork:
    """Filter weights by (offset, byte, filter), filter biases, output weights and output bias."""

    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    @classmethod
    def new(cls) -> ByteNetwork:
        rng = np.random.default_rng(SEED)
        return cls(
            rng.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32),
            np.zeros(FILTERS, dtype=np.float32),
            rng.normal(0, 0.5, FILTERS).astype(np.float32),
            np.zeros(1, dtype=np.float32),
        )

    def strongest(self, chunks: np.ndarray, lengths: np.ndarray, where: bool = False):
        """Each filter's largest answer in each chunk, and optionally its position."""
        best = np.empty((len(chunks), FILTERS), dtype=np.float32)
        place = np.empty((len(chunks), FILTERS), dtype=np.int64) if where else None
        for i in range(0, len(chunks), 64):
            part = chunks[i : i + 64]
            answers = self.filters[0].take(part[:, :CHUNK], axis=0)
            for k in range(1, WIDTH):
                answers += self.filters[k].take(part[:, k : k + CHUNK], axis=0)
            for row in np.flatnonzero(lengths[i : i + 64] < CHUNK):
                answers[row, lengths[i + row] :] = -np.inf
            if where:
                place[i : i + 64] = answers.argmax(axis=1)
            best[i : i + 64] = answers.max(axis=1)
        return best + self.bias, place

    def scores(self, texts: list[bytes]) -> np.ndarray:
        chunks, lengths, owner = cut(texts)
        pooled = np.maximum(self.strongest(chunks, lengths)[0], 0)
        total = np.add.reduceat(pooled, np.searchsorted(owner, np.arange(len(texts))), axis=0)
        logit = (total / np.bincount(owner)[:, None]) @ self.weights + self.offset
        return 1 / (1 + np.exp(-np.clip(logit.astype(np.float64), -30, 30)))


def train(texts: list[bytes], labels: np.ndarray) -> ByteNetwork:
    """Fit the network by Adam on the log loss; the same texts give the same network."""
    network, rng = ByteNetwork.new(), np.random.default_rng(SEED)
    values = [network.filters, network.bias, network.weights, network.offset]
    means, squares = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    order = np.empty(0, dtype=np.int64)
    for step in range(1, STEPS + 1):
        while len(order) < TEXTS_PER_STEP:
            order = np.concatenate((order, rng.permutation(len(texts))))
        rows, order = order[:TEXTS_PER_STEP], order[TEXTS_PER_STEP:]
        chunks, lengths, owner = cut([texts[r] for r in rows])
        best, place = network.strongest(chunks, lengths, where=True)
        counts = np.bincount(owner)[:, None]
        pooled = np.zeros((len(rows), FILTERS), dtype=np.float32)
        np.add.at(pooled, owner, np.maximum(best, 0))
        pooled /= counts
        score = 1 / (1 + np.exp(-np.clip(pooled @ network.weights + network.offset, -30, 30)))
        error = ((score - labels[rows]) / len(rows)).astype(np.float32)
        back = (error[:, None] * network.weights / counts)[owner] * (best > 0)
        filters = np.zeros_like(network.filters)
        for k in range(WIDTH):
            seen = np.take_along_axis(chunks, place + k, axis=1)
            np.add.at(filters[k], (seen, np.arange(FILTERS)), back)
        gradients = [filters, back.sum(axis=0), error @ pooled, error.sum(keepdims=True)]
        rate = 0.01 * (1 - step / STEPS)
        for value, gradient, mean, square in zip(values, gradients, means, squares):
            mean += 0.1 * (gradient - mean)
            square += 0.001 * (gradient**2 - square)
            value -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return network


def _score(network: ByteNetwork, text_column: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_column):
                texts = [t or b"" for t in part.column(text_column).cast(pa.binary()).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(network.scores(texts))], [*part.schema.names, "_quality"])

    return run


def fit(documents: DataFrame, labels: DataFrame, usable: Column, id_column: str = "doc_id", text_column: str = "text") -> ByteNetwork:
    """Train on ``labels`` (id, ``quality`` 0 or 1) whose row satisfies ``usable``.

    At most ``TRAINING_TEXTS`` labelled texts are taken, by a hash of the id. Rows without a
    label, an id or a text teach nothing; without any usable row every score is near one half.
    """
    known = labels.where(usable & F.col("quality").isin(0, 1)).select(id_column, "quality").dropDuplicates([id_column])
    texts = documents.where(F.octet_length(text_column) <= TRAINING_BYTES).select(id_column, F.col(text_column).alias("_text"))
    # Half as many again are drawn, as some have no text within the bound.
    drawn = known.orderBy(F.xxhash64(id_column), id_column).limit(TRAINING_TEXTS * 3 // 2)
    rows = texts.join(F.broadcast(drawn), id_column).orderBy(F.xxhash64(id_column), id_column).limit(TRAINING_TEXTS).collect()
    if not rows:
        return ByteNetwork.new()
    return train([r["_text"].encode() for r in rows], np.array([r["quality"] for r in rows], dtype=np.float32))


def score(documents: DataFrame, network: ByteNetwork, text_column: str = "text") -> DataFrame:
    """``documents`` with ``_quality``: the probability that the whole text is good.

    Null texts are scored as empty ones; all columns are carried along.
    """
    schema = ", ".join(f"`{name}` {kind}" for name, kind in documents.dtypes)
    return documents.mapInArrow(_score(network, text_column), f"{schema}, _quality double")
