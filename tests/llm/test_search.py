"""Nearest vectors and fingerprints against brute force, on values made up for the tests."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from ridegrid.llm import jobs, simhash
from ridegrid.llm.nearest import hadamard, nearest_vectors


def test_hadamard_keeps_lengths_and_is_its_own_inverse():
    x = np.random.default_rng(0).normal(size=(5, 16))
    assert np.allclose(hadamard(hadamard(x)), x)
    assert np.allclose(np.linalg.norm(hadamard(x), axis=1), np.linalg.norm(x, axis=1))


def test_nearest_vectors_recall_ties_and_odd_rows(spark):
    rng = np.random.default_rng(1)
    vectors = {i: rng.normal(size=20).round(3).tolist() for i in range(600)}
    for i in range(100, 120):
        vectors[i] = vectors[100]
    bad = {900: None, 901: [0.0] * 20, 902: [None] + [1.0] * 19, 903: [float("nan")] * 20, 904: [float("inf")] * 20, 950: []}
    rows = spark.createDataFrame(list((vectors | bad).items()), "vec_id bigint, embedding array<double>").withColumn("id", F.lit(0))
    found = nearest_vectors(rows, F.col("vec_id") % 50 == 0).collect()
    ids, held = np.array(list(vectors)), np.array(list(vectors.values()))
    held /= np.linalg.norm(held, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 600, 50):
        scores = (held @ held[q]).round(12)
        best = [i for _, i in sorted((-s, i) for s, i in zip(scores, ids) if i != q)][:5]
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in own] == [1, 2, 3, 4, 5]
        assert np.allclose([r.score for r in own], [scores[r.vec_id] for r in own])
        hits += len(set(best) & {r.vec_id for r in own})
        if q == 100:
            assert [r.vec_id for r in own] == [101, 102, 103, 104, 105]
    assert len(found) == 60 and hits >= 0.9 * 60


def test_few_vectors_are_all_found(spark):
    rows = spark.createDataFrame([(i, [1.0, float(i)]) for i in range(4)] + [(9, [1.0])], "vec_id bigint, embedding array<float>")
    found = nearest_vectors(rows, F.lit(True)).collect()
    assert sorted((r.query_id, r.vec_id) for r in found) == [(a, b) for a in range(4) for b in range(4) if a != b]
    assert nearest_vectors(rows.limit(0), F.lit(True)).count() == 0


def test_fingerprints_follow_the_votes(spark):
    words = [f"w{i}" for i in range(500)]
    near = [*words[:250], "changed", *words[251:]]
    texts = {1: " ".join(words), 2: "\n".join(words).upper(), 3: " ".join(near), 4: " ".join(reversed(words)), 5: None, 6: "  ", 7: "a b", 8: "a b"}
    rows = spark.createDataFrame(list(texts.items()), "id bigint, text string")
    found = {r.id: r.fingerprint & (2**64 - 1) for r in simhash.fingerprints(rows, "id").collect()}
    assert found[1] == found[2] and found[5] == found[6] == 0 and found[7] == found[8]
    assert (found[1] ^ found[3]).bit_count() < 12 < (found[1] ^ found[4]).bit_count()
    # Majorities counted one by one.
    terms = [r[0] for r in spark.createDataFrame([(words[i : i + 5],) for i in range(496)], "w array<string>").select(
        F.xxhash64(F.transform("w", lambda w: F.xxhash64(w)))).collect()]
    want = sum(1 << b for b in range(64) if 2 * sum(t >> b & 1 for t in terms) > len(terms))
    assert found[1] == want
    assert simhash.fingerprints(rows.limit(0), "id").count() == 0


def test_all_fingerprints_within_the_radius_are_found(spark):
    rng = random.Random(6)
    values = {rng.getrandbits(64) - 2**63 for _ in range(40)}
    for v in list(values):
        for flips in range(1, 6):
            values.add(int(np.int64(v) ^ np.bitwise_xor.reduce([np.int64(np.uint64(1 << b).view(np.int64)) for b in rng.sample(range(64), flips)])))
    rows = spark.createDataFrame([(v,) for v in values], "fingerprint bigint")
    got = {(r.fingerprint, r.neighbour) for r in simhash.within_radius(rows, rows).collect()}
    assert got == {(a, b) for a in values for b in values if 1 <= ((a ^ b) & (2**64 - 1)).bit_count() <= 3}


def test_near_documents_count_those_with_the_same_fingerprint(spark):
    prints = {0: 0, 1: 0, 2: 0, 3: 7, 4: 7, 5: 15, 6: -1, 7: 1 << 40}
    rows = spark.createDataFrame(list(prints.items()), "id bigint, fingerprint bigint")
    found = {r.id: r.near for r in simhash.near_documents(rows.where("id != 2"), rows).collect()}
    assert found == {0: 5, 1: 5, 3: 5, 4: 5, 5: 2, 6: 0, 7: 3}


def test_fingerprinted_copies_are_near_each_other(spark, tmp_path):
    texts = [(0, "one text " * 30), (1, "one text " * 30), (100, "quite another story of its own")]
    spark.createDataFrame(texts, "doc_id bigint, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r.near_fingerprints for r in jobs.fingerprint_documents(spark, str(tmp_path)).collect()}
    assert found == {0: 1, 1: None, 100: 0}


def test_previous_ids_wrap_around(spark):
    ids = [5, -3, 10**12, 7, 0]
    found = {r.id: r.previous for r in simhash.with_previous(spark.createDataFrame([(i,) for i in ids], "id bigint")).collect()}
    assert found == {10**12: 7, 7: 5, 5: 0, 0: -3, -3: 10**12}
