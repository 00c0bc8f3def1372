"""Quality and language models: held-out accuracy, and the sums they are built on."""

from __future__ import annotations

import itertools
import math
import os
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from ridegrid.llm import language, quality

from ..conftest import data_dir

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_chunks_cover_every_byte():
    texts = [b"", b"ab", bytes(range(1, 256)) * 9]
    chunks, lengths, owner = quality.cut(texts)
    for i, text in enumerate(texts):
        own = np.flatnonzero(owner == i)
        assert b"".join(chunks[k, : lengths[k]].tobytes() for k in own).rstrip(b"\0") == text


def test_network_finds_a_pattern_anywhere_in_a_text():
    rng = random.Random(2)
    texts, labels = [], []
    for i in range(300):
        text = bytearray(rng.choice(b"abcdefgh ") for _ in range(rng.randrange(20, 1500)))
        if i % 2:
            for at in range(0, len(text) - 3, 40):
                text[at : at + 3] = b"#!#"
        texts.append(bytes(text))
        labels.append(float(i % 2 == 0))
    network = quality.train(texts[:200], np.array(labels[:200], dtype=np.float32))
    assert ((network.scores(texts[200:]) > 0.5) == np.array(labels[200:], dtype=bool)).mean() > 0.95


def test_quality_of_held_out_documents(spark):
    folder = data_dir("sf0.01")
    documents, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    network = quality.fit(documents, labels, F.col("doc_id") % 5 != 0)
    rows = quality.score(documents, network).join(labels, "doc_id").where("doc_id % 5 = 0").select("_quality", "quality").collect()
    good, bad = ([r[0] for r in rows if r[1] == q] for q in (1, 0))
    assert np.mean([g > b for g in good for b in bad]) > 0.95


def test_quality_of_odd_rows(spark):
    rows = spark.createDataFrame([(1, None, 0.5), (2, "", 0.5), (3, "x" * 70_000, 0.5)], "doc_id bigint, text string, quality double")
    scored = quality.score(rows, quality.ByteNetwork.new()).collect()
    assert len(scored) == 3 and all(0 <= r._quality <= 1 for r in scored)
    assert scored[0]._quality == scored[1]._quality
    assert quality.score(rows.limit(0), quality.ByteNetwork.new()).count() == 0


def test_word_probability_sums_all_segmentations():
    pieces = {p: i for i, p in enumerate(["▁", "▁a", "a", "b", "ab", "▁ab", "ba"])}
    probability = np.random.default_rng(0).dirichlet(np.ones(len(pieces) + 1), 2).T
    model = language.PieceModel(["x", "y"], pieces, probability)
    for word in ("a", "abba", "acb", "bab"):
        text, total = "▁" + word, np.zeros(2)
        for n in range(len(text)):
            for cuts in itertools.combinations(range(1, len(text)), n):
                parts = [text[i:j] for i, j in zip((0, *cuts), (*cuts, len(text)))]
                if all(p in pieces or len(p) == 1 for p in parts):
                    total += np.prod([probability[pieces.get(p, len(pieces))] for p in parts], axis=0)
        assert np.allclose(model.word_scores([word])[0], np.log(total))
    twice, _ = model.text_scores(pa.array(["abba, ABBA!", "abba"]))
    assert np.allclose(twice[0], 2 * twice[1])
    # Long runs of letters are one word too, however small their probability.
    long = ["abbacab" * 5, "ab" * 32, "b" * 33]
    assert np.allclose(model.text_scores(pa.array(long))[0], model.word_scores(long))
    longer, _ = model.text_scores(pa.array(["ab" * 5000, "ab" * 10000, "ab" * 15000]))
    assert np.isfinite(longer).all() and np.allclose(longer[2] - longer[1], longer[1] - longer[0])


def test_language_of_held_out_documents(spark):
    documents = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    model = language.fit(documents.where("doc_id % 4 != 2"), VOCABULARY)
    rows = language.identify(documents.where("doc_id % 4 = 2"), model).select("lang", "_lang", "_score").collect()
    assert np.mean([r.lang == r._lang for r in rows]) > 0.98
    assert all(0 <= r._score <= 1 for r in rows)


def test_language_of_odd_rows(spark):
    texts = [(1, "aaa bbb", "x"), (2, "ccc ddd", "y"), (3, None, "x"), (4, "", None), (5, "12 !?", "y"), (6, "aaa " * 30_000, None), (7, "a" * 5000, None)]
    rows = spark.createDataFrame(texts, "doc_id bigint, text string, lang string")
    found = {r.doc_id: r for r in language.identify(rows, language.fit(rows, VOCABULARY)).collect()}
    assert [found[i]._lang for i in (1, 2, 3, 4, 5, 6)] == ["x", "y", "und", "und", "und", "x"]
    assert all(math.isfinite(r._score) for r in found.values())
    untaught = language.identify(rows, language.fit(rows.limit(0), VOCABULARY)).collect()
    assert {r._lang for r in untaught} == {"und"}
