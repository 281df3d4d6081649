"""Runnable queries over the document tables, each a function of ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.llm import (
    exact_dedup,
    jaccard_join,
    language_id,
    lexical_search,
    line_dedup,
    mixing,
    packing,
    quality,
    repeated_passages,
    sharding,
    simhash_join,
    tables,
)

WORD = r"[^\x20\x09-\x0D]+"
SOURCE_WEIGHTS = [5.0, 2.0, 1.0]
GOOD_SCORE = 0.3


def id_remainder(modulus: int) -> Column:
    """A document's fold: the CRC-32 of its ``doc_id`` as text, modulo ``modulus``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens; one row per piece, with a checksum of its ids."""
    pieces = packing.pack_documents(tables.documents(spark, data_dir), os.environ["TOKENIZER_DIR"])
    return pieces.select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language; a third of the documents is held out from learning."""
    documents = tables.documents(spark, data_dir)
    found = language_id.identify_languages(documents, documents.where(id_remainder(3) != 1))
    return found.select("doc_id", (id_remainder(3) == 1).alias("held_out"), "lang_pred", "score")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with equal texts, letter case aside, and mark the one that stays."""
    found = exact_dedup.find_exact_copies(tables.documents(spark, data_dir))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that ten or more sources share from every document."""
    return line_dedup.strip_boilerplate(tables.documents(spark, data_dir).withColumnRenamed("source", "site"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality; a fifth of the labels is held out from learning."""
    known = tables.labels(spark, data_dir).where(id_remainder(5) != 0).select("doc_id", F.col("quality").alias("label"))
    scored = quality.score_quality(tables.documents(spark, data_dir), known)
    return scored.select("doc_id", (id_remainder(5) == 0).alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def with_word_counts(documents: DataFrame) -> DataFrame:
    """Add ``size``: the number of words of the text."""
    return documents.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))


def with_length_preference(sized: DataFrame) -> DataFrame:
    """Add ``preference``: the binary digits of ``size``, so that long texts, which teach more context, come more often."""
    return sized.withColumn("preference", F.length(F.bin("size")).cast("double"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents to one and a half times their words, with sources weighted 5, 2, 1 in turn and long texts preferred."""
    documents = tables.documents(spark, data_dir)
    weights = mixing.cyclic_weights(documents.select("source").distinct(), SOURCE_WEIGHTS)
    mixed = mixing.mix_sources(with_length_preference(with_word_counts(documents)), weights)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put all documents into 24 shards of nearly equal bytes, equal texts together."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    sized = tables.documents(spark, data_dir).select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.md5(text).alias("together")
    )
    placed = sharding.balanced_shards(sized, 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share 90 % of their three-word shingles, directly or through others."""
    return jaccard_join.link_similar(tables.documents(spark, data_dir), words_each=3, percent=90)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte strings that an earlier document has, and sum up what each document lost."""
    cut = repeated_passages.remove_repeats(tables.documents(spark, data_dir), length=50)
    return cut.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("starts").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to see what the corpus gives away of it."""
    return lexical_search.search_items(tables.documents(spark, data_dir), tables.benchmark(spark, data_dir))


def near_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose fingerprints differ in at most three bits, directly or through others."""
    return simhash_join.link_near_prints(tables.documents(spark, data_dir))
