"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept. Except for the last, which returns
the pieces of the training sequences with their token ids, every stage returns the columns of the
documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.llm import packing, quality
from ridegrid.llm.mixing import mix_sources
from ridegrid.llm.neardups import near_duplicates
from ridegrid.llm.repeats import remove_repeats
from ridegrid.llm.tables import prepare_text_session, read_columns, written
from ridegrid.operators.sizing import broadcast_if_small

LEAST_QUALITY = 0.3
# The mixture takes this part of all tokens, so that large sources make room for small ones.
MIXED_SHARE = 0.9


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that the quality network, trained on all labels, finds poor."""
    labels = read_columns(spark, sf_dir, "labels", "doc_id", "quality")
    network = quality.fit(docs, labels, F.lit(True))
    return quality.score(docs, network).where(F.col("_quality") >= LEAST_QUALITY).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    prepare_text_session(spark)
    groups = near_duplicates(docs)
    others = written(groups.where("id != component_id").select(F.col("id").alias("doc_id")), "near-duplicates")
    return docs.join(broadcast_if_small(others), "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words that an earlier document holds; drop documents that lose every word."""
    prepare_text_session(spark)
    kept = remove_repeats(docs, keep_blanks=True).where("_n_removed = 0 or _n_removed < _n_words")
    n_chars = F.when(F.col("_n_removed") > 0, F.char_length("text")).otherwise(F.col("n_chars"))
    return kept.withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring lengths, languages and sources nearer to equal shares, using no document twice."""
    prepare_text_session(spark)
    length = F.char_length(F.coalesce("text", F.lit("")))
    domain = F.when(length < 1000, "note").when(length < 10000, "article").otherwise("book")
    tokens = F.regexp_count("text", F.lit(r"\S+"))
    mixed = mix_sources(docs.withColumn("_domain", domain), ["_domain", "lang", "source"], tokens, share=MIXED_SHARE)
    return mixed.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and place their pieces, with their token ids, in sequences of 4096 tokens."""
    prepare_text_session(spark)
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.token_pieces(docs, vocabulary, end_id=2).withColumn("ids_crc32", F.crc32("ids"))
    # Places are found without the token ids, which then move only once, to the place of their piece.
    pieces = written(pieces.withColumn("_piece", F.monotonically_increasing_id()), "token-pieces")
    placed = packing.pack(pieces.drop("ids")).join(pieces.select("_piece", "ids"), "_piece")
    return placed.drop("_piece").withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("source mixture", balance_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each result is written before the next stage reads it."""
    docs = prepare_text_session(spark).read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
