"""The text operators applied to the tables of a source folder, one function per job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.llm import archives, language, packing, quality, simhash
from ridegrid.llm.audit import audit_filters
from ridegrid.llm.extraction import extract_text
from ridegrid.llm.mixing import mix_sources
from ridegrid.llm.neardups import near_duplicates
from ridegrid.llm.nearest import nearest_vectors
from ridegrid.llm.repeats import remove_repeats
from ridegrid.llm.shards import shard_documents
from ridegrid.llm.tables import read_columns, written


def remove_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, how many words lie in passages of 50 words that an earlier document holds.

    ``kept_sha256`` is the digest of the kept words, joined by one blank.
    """
    documents = read_columns(spark, source_dir, "documents", "doc_id", "text")
    return remove_repeats(documents).select(
        "doc_id",
        F.col("_n_words").alias("n_words"),
        F.col("_n_removed").alias("n_removed"),
        F.sha2("text", 256).alias("kept_sha256"),
    )


def group_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles overlap by at least 85 %."""
    documents = read_columns(spark, source_dir, "documents", "doc_id", "text")
    groups = near_duplicates(documents, shingle=3, percent=85)
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def _remainder(divisor: int):
    """A fixed, even split of the documents by their id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(divisor))


def score_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability that each document is good, learned from four fifths of the labels."""
    documents = read_columns(spark, source_dir, "documents", "doc_id", "text")
    labels = read_columns(spark, source_dir, "labels", "doc_id", "quality")
    network = quality.fit(documents, labels, _remainder(5) != 0)
    return quality.score(documents, network).select(
        "doc_id",
        (_remainder(5) == 0).alias("held_out"),
        F.col("_quality").alias("score"),
        (F.col("_quality") >= 0.3).cast("int").alias("predicted"),
    )


def identify_languages(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The most probable language of each document, learned from three quarters of them."""
    documents = read_columns(spark, source_dir, "documents", "doc_id", "text", "lang")
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = language.fit(documents.where(_remainder(4) != 2), vocabulary)
    return language.identify(documents.select("doc_id", "text"), model).select(
        "doc_id", (_remainder(4) == 2).alias("held_out"), F.col("_lang").alias("lang_pred"), F.col("_score").alias("score")
    )


def pack_documents(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each tokenized document lies in training sequences of 4096 tokens."""
    documents = read_columns(spark, source_dir, "documents", "doc_id", "text")
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.token_pieces(documents, vocabulary, end_id=2)
    placed = packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    return placed.select(F.col("id").alias("doc_id"), "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def archive_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages to web archives, read them back and describe each page's record."""
    pages = read_columns(spark, source_dir, "pages", "page_id", "url", "html")
    records = pages.select(F.col("page_id").alias("id"), F.col("url").alias("uri"), F.col("html").alias("payload"))
    chunks = archives.read_archives(archives.write_archives(records), with_data=False)

    def page(column: str):
        return F.substring_index(column, ":", -1).cast("long")

    return chunks.where("is_last").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )


def assign_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Put all documents into 24 shards of nearly equal bytes, equal texts together."""
    documents = read_columns(spark, source_dir, "documents", "doc_id", "text")
    return shard_documents(documents).select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


# Relative weights of document lengths, the top level of the mixture.
LENGTH_WEIGHTS = {"domain": {"note": 1.0, "article": 3.0, "book": 2.0}}


def mix_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """A training mixture as large as the corpus, balanced over lengths, languages and sources.

    The documents name no domain, so their length class stands for it. Small branches are used up
    to four times; ``epoch`` tells the uses of a document apart.
    """
    documents = read_columns(spark, source_dir, "documents", "doc_id", "text", "lang", "source")
    n_chars = F.char_length(F.coalesce("text", F.lit("")))
    domain = F.when(n_chars < 1000, "note").when(n_chars < 10000, "article").otherwise("book")
    tokens = F.regexp_count("text", F.lit(r"\S+"))
    narrow = documents.select("doc_id", domain.alias("domain"), "lang", "source", tokens.alias("tokens"))
    mixed = mix_sources(narrow, ["domain", "lang", "source"], F.col("tokens"), weights=LENGTH_WEIGHTS, epochs=4)
    return mixed.withColumnRenamed("_epoch", "epoch")


def find_nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    embeddings = read_columns(spark, source_dir, "embeddings", "vec_id", "embedding")
    return nearest_vectors(embeddings, F.col("vec_id") % 50 == 0)


def fingerprint_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of all documents and of an edited version of each, and how alike they are.

    The edit replaces the last third of a text by the beginning of the next document's text, in
    descending order of ids. ``near_fingerprints`` counts the other documents of the corpus
    whose fingerprints are the same or differ in up to three bits, for every hundredth document.
    """
    documents = read_columns(spark, source_dir, "documents", "doc_id", "text")
    texts = documents.select(F.col("doc_id").alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    order = written(simhash.with_previous(texts.select("id", F.char_length("text").cast("long").alias("n_chars"))), "neighbours")
    replaced = F.expr("cast(n_chars div 3 as int)")
    # Both joins read the texts through the same exchange.
    given = order.select(F.col("id").alias("to"), F.col("previous").alias("id"), replaced.alias("n"))
    given = texts.join(given, "id").select(F.col("to").alias("id"), F.expr("left(text, n)").alias("given"))
    edited = texts.join(given, "id").withColumn("n_chars", F.char_length("text").cast("long"))
    edited = edited.withColumn("edited", F.concat(F.expr("left(text, cast(n_chars - n_chars div 3 as int))"), "given"))
    versions = [F.struct(F.lit(e).alias("is_edited"), F.col(c).alias("text")) for e, c in ((False, "text"), (True, "edited"))]
    both = edited.select("id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), F.inline(F.array(*versions)))
    prints = simhash.fingerprints(both, "id", "n_chars", "edited_sha256", "is_edited")
    one = [F.max(F.when(F.col("is_edited") == e, F.col("fingerprint"))).alias(name) for e, name in ((False, "fingerprint"), (True, "edited"))]
    prints = written(prints.groupBy("id", "n_chars", "edited_sha256").agg(*one), "fingerprints")

    near = simhash.near_documents(prints.where("id % 100 = 0"), prints).withColumnRenamed("near", "near_fingerprints")
    following = prints.select(F.col("id").alias("previous"), F.col("fingerprint").alias("following"))
    result = prints.join(order.select("id", "previous"), "id").join(following, "previous").join(near, "id", "left")

    def text_of(name: str):
        return F.lower(F.lpad(F.hex(name), 16, "0"))

    return result.select(
        F.col("id").alias("doc_id"),
        "n_chars",
        "edited_sha256",
        text_of("fingerprint").alias("fingerprint"),
        text_of("edited").alias("edited_fingerprint"),
        simhash.likeness(F.col("fingerprint"), F.col("edited")).alias("near_edited"),
        simhash.likeness(F.col("fingerprint"), F.col("following")).alias("near_next"),
        "near_fingerprints",
    )


def audit_text_filters(spark: SparkSession, source_dir: str) -> DataFrame:
    """What five text filters remove from each source, in every order of application."""
    documents = read_columns(spark, source_dir, "documents", "doc_id", "text", "source")
    return audit_filters(documents, read_columns(spark, source_dir, "labels", "doc_id", "quality", "toxic"))


def extract_main_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """The article of every page, without menus, adverts and markup."""
    pages = read_columns(spark, source_dir, "pages", "page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.char_length("text").cast("long"))
