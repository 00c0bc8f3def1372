"""Archives, shards, mixtures and packed sequences: exact round trips and brute force."""

from __future__ import annotations

import base64
import hashlib
import itertools
import os
import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ridegrid.llm import archives, packing
from ridegrid.llm.mixing import mix_sources
from ridegrid.llm.shards import contiguous_shards, shard_documents, smallest_capacity

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_archives_round_trip_in_chunks(spark):
    payloads = {1: "é" * 5000, 2: None, 3: "", 4: "a\r\n\r\nWARC/1.1\r\n", 5: "é" * 5000, 6: "x"}
    rows = [(i, None if i == 4 else f"http://h/{i}\r\nX: y", p, "k") for i, p in payloads.items()]
    records = spark.createDataFrame(rows, "id bigint, uri string, payload string, digest string").repartition(2)
    found = {}
    for r in archives.read_archives(archives.write_archives(records), chunk_bytes=999).collect():
        found.setdefault(int(r.record_id.rpartition(":")[2]), []).append(r)
    assert set(found) == set(payloads)
    for i, chunks in found.items():
        data = (payloads[i] or "").encode()
        chunks.sort(key=lambda r: r.chunk_no)
        last = chunks[-1]
        assert [r.is_last for r in chunks] == [False] * (len(chunks) - 1) + [True]
        assert (last.payload_bytes, last.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        first = {3: 2, 5: 1}.get(i)
        assert last.refers_to == (f"urn:record:{first}" if first else None)
        assert last.record_type == ("revisit" if first else "response")
        if not first:
            assert b"".join(bytes(r.chunk) for r in chunks) == data and max(len(r.chunk) for r in chunks) <= 999
            so_far = np.cumsum([len(r.chunk) for r in chunks])
            assert [r.payload_digest for r in chunks] == [base64.b32encode(hashlib.sha1(data[:n]).digest()).decode() for n in so_far]


def test_archives_of_no_records(spark):
    none = spark.createDataFrame([], "id bigint, uri string, payload string")
    assert archives.read_archives(archives.write_archives(none)).count() == 0


def test_smallest_capacity_matches_brute_force():
    rng = random.Random(3)
    for _ in range(60):
        sizes = [rng.randrange(1, 30) for _ in range(rng.randrange(1, 9))]
        shards = rng.randrange(1, 5)
        splits = itertools.combinations_with_replacement(range(len(sizes) + 1), shards - 1)
        best = min(max(sum(sizes[a:b]) for a, b in zip((0, *cuts), (*cuts, len(sizes)))) for cuts in splits)
        assert smallest_capacity(sizes, shards) == best
        chosen = contiguous_shards(sizes, shards)
        assert chosen == sorted(chosen) and len(chosen) == len(sizes)
        assert max(sum(s for s, c in zip(sizes, chosen) if c == k) for k in range(shards)) == best


def test_shards_keep_equal_texts_together(spark):
    texts = ["copy" * 50] * 300 + [None, None, "", ""] + [f"text {i} " * (i % 9) for i in range(600)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").withColumn("shard", F.lit("clash"))
    rows = shard_documents(documents).collect()
    assert len(rows) == len(texts)
    places, where = {}, {}
    for r in rows:
        assert r.size == len((texts[r.id] or "").encode()) + 8
        places.setdefault(r.shard, []).append(r.slot)
        where.setdefault(texts[r.id], set()).add(r.shard)
    assert all(sorted(slots) == list(range(len(slots))) for slots in places.values())
    assert all(len(shards) == 1 for shards in where.values()) and set(places) == set(range(24))
    assert shard_documents(documents.limit(0)).count() == 0


def test_mixture_shares_shortages_among_siblings_first(spark):
    held = {("a", "x"): 100, ("a", "y"): 900, ("b", "x"): 1000, ("b", None): 1000}
    rows = [(i, kind, lang, 1) for i, (kind, lang) in enumerate(k for k, n in held.items() for _ in range(n))]
    documents = spark.createDataFrame(rows, "doc_id bigint, kind string, lang string, node int")
    weights = {"kind": {"a": 1.0, "b": 1.0}, "lang": {"x": 1.0, "y": 1.0}}
    mixed = mix_sources(documents, ["kind", "lang"], F.col("node"), share=0.4, weights=weights)
    counts = {(r.kind, r.lang): r["count"] for r in mixed.groupBy("kind", "lang").count().collect()}
    # Each kind gets 600: the small leaf gives all it has, and its sibling makes up for it.
    assert counts == {("a", "x"): 100, ("a", "y"): 500, ("b", "x"): 300, ("b", None): 300}
    again = mix_sources(documents.repartition(5), ["kind", "lang"], F.col("node"), share=0.4, weights=weights)
    assert {r.doc_id for r in again.collect()} == {r.doc_id for r in mixed.collect()}


def test_mixture_repeats_small_sources(spark):
    documents = spark.createDataFrame([(i, "s" if i < 10 else "l") for i in range(110)], "doc_id bigint, source string")
    equal = {"source": {"s": 1.0, "l": 1.0}}
    mixed = mix_sources(documents, ["source"], F.lit(1), weights=equal, epochs=3).collect()
    small = [(r.doc_id, r._epoch) for r in mixed if r.source == "s"]
    assert sorted(small) == [(i, e) for i in range(10) for e in range(3)]
    assert len(mixed) == 110 and len({(r.doc_id, r._epoch) for r in mixed}) == 110
    whole = mix_sources(documents, ["source"], F.lit(1))
    assert whole.count() == 110
    assert mix_sources(documents.limit(0), ["source"], F.lit(1)).count() == 0


def test_packed_pieces_restore_the_documents(spark):
    rng = random.Random(4)
    texts = {i: " ".join(rng.choice(["the", "Straße", "x1,y", "naïve", " ", "<|endoftext|>", "日本語"]) for _ in range(rng.randrange(1, 900))) for i in range(80)}
    texts |= {80: None, 81: "", 82: "word " * 9000}
    documents = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id bigint, text string, start int").repartition(3)
    rows = packing.pack(packing.token_pieces(documents, VOCABULARY, 2, sequence=512), 512).collect()
    tokenizer = Tokenizer.from_file(VOCABULARY)
    for i, text in texts.items():
        pieces = sorted((r for r in rows if r.id == i), key=lambda r: r.start)
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], dtype="<u4")
        assert b"".join(bytes(r.ids) for r in pieces) == ids.tobytes()
        assert [r.start for r in pieces] == [0, *np.cumsum([r.length for r in pieces])[:-1]]
        assert {r.doc_tokens for r in pieces} == {len(ids)}
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for spans in sequences.values():
        spans.sort()
        assert [o for o, _ in spans] == [0, *np.cumsum([n for _, n in spans])[:-1]] and sum(n for _, n in spans) <= 512
    assert sum(r.length for r in rows) / (512 * len(sequences)) > 0.95
    assert packing.pack(packing.token_pieces(documents.limit(0), VOCABULARY, 2)).count() == 0


def test_piece_lengths_fill_whole_fractions():
    for n in range(1, 9000, 7):
        lengths = packing.piece_lengths(n)
        assert sum(lengths) == n and min(lengths) > 0
        assert all((4096 // size) * size >= 4096 * 0.95 for size in lengths)
