"""The corpus pipeline over the smallest tables and the odd ones."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from ridegrid.llm.tables import written

from ..conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stages_keep_the_columns_and_most_documents(spark, scale):
    folder = data_dir(scale)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = written(stage(spark, docs, folder), "test-stage")
        assert kept.dtypes == docs.dtypes, name
        assert 0.6 * docs.count() < kept.count() <= docs.count(), name
        assert kept.select("doc_id").distinct().count() == kept.count(), name
        docs = kept
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_packed_sequences_hold_the_tokens_of_all_documents(spark):
    texts = {1: "the cat " * 3000, 2: "a short text", 3: None, 4: "the end"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").repartition(3)
    # A repeated row is packed as often as it occurs, and so is one without an id.
    docs = docs.union(docs.where("doc_id = 2")).union(docs.where("doc_id = 4").selectExpr("cast(null as bigint)", "text"))
    sequences = {}
    for r in corpus_pipeline.pack_sequences(spark, docs, "").collect():
        assert len(r.ids) == 4 * r.length
        sequences.setdefault(r.sequence_id, {})[r.offset] = bytes(r.ids)
    packed = np.concatenate([np.frombuffer(b"".join(own[at] for at in sorted(own)), "<u4") for own in sequences.values()])
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = [i for text in [*texts.values(), texts[2], texts[4]] for i in [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]]
    assert sorted(packed.tolist()) == sorted(want)
