"""From raw documents to packed training sequences: filter, deduplicate, mix and pack."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.llm import exact_dedup, jaccard_join, mixing, packing, quality, tables
from forumlens.llm.queries import GOOD_SCORE, SOURCE_WEIGHTS, with_length_preference, with_word_counts


def with_row_ids(docs: DataFrame) -> DataFrame:
    """Add ``_row_id``, which tells apart rows that differ in ``doc_id`` or text.

    It is the ``doc_id`` wherever one row alone has it.  Rows whose ``doc_id`` is NULL or
    repeated get a 64-bit hash of it and their text, so reruns agree.
    """
    repeated = docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1 OR doc_id IS NULL")
    repeated = tables.stored(repeated.select(F.col("doc_id").alias("_repeated_id")), "repeated-ids")
    if repeated.isEmpty():
        return docs.withColumn("_row_id", F.col("doc_id"))
    unclear = F.col("doc_id").isNull() | F.col("_repeated_id").isNotNull()
    marked = docs.join(repeated, F.col("doc_id") == F.col("_repeated_id"), "left")
    return marked.withColumn("_row_id", F.when(unclear, F.xxhash64("doc_id", "text")).otherwise(F.col("doc_id"))).drop("_repeated_id")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, fitted on all labels, rejects.

    Every whole text is scored, NULL and empty ones too; columns stay as they are.
    """
    labelled = tables.labels(spark, sf_dir).select("doc_id", F.col("quality").alias("label"))
    classes = quality.fit_classes(quality.document_statistics(docs).join(labelled, "doc_id"))
    return docs.where(quality.quality_of(classes)(docs["text"]) >= GOOD_SCORE)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts, the one with the largest ``doc_id``.

    NULL counts as an empty text, and rows that agree in everything leave one.
    """
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group that shares 80 % of its five-word shingles.

    The first is the one with the smallest ``_row_id``; rows with a NULL or repeated
    ``doc_id`` are judged each by its own text.
    """
    rows = with_row_ids(docs)
    surplus = jaccard_join.link_similar(rows.withColumn("doc_id", F.col("_row_id"))).where("doc_id <> component_id")
    # as a table its size is known before the join is planned, so a short list costs no shuffle of the texts
    surplus = tables.stored(surplus.select(F.col("doc_id").alias("_row_id")), "near-copies")
    return rows.join(surplus, "_row_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until each source has its share of words; long ones come more often.

    Rows with a NULL or repeated ``doc_id`` are drawn each on its own.  No two rows may
    agree in both ``doc_id`` and text, which holds once exact copies are dropped.
    """
    rows = with_row_ids(docs)
    weights = mixing.cyclic_weights(docs.select("source").distinct(), SOURCE_WEIGHTS)
    sized = with_length_preference(with_word_counts(rows)).withColumn("doc_id", F.col("_row_id"))
    copies = mixing.mix_sources(sized, weights).where("copies > 0").select(F.col("doc_id").alias("_row_id"), F.col("copies").alias("_copies"))
    return rows.join(copies, "_row_id").withColumn("_copies", F.explode(F.array_repeat("_copies", F.col("_copies")))).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the mix into sequences of 1024 tokens, one row per piece.

    Repeated documents are packed as often as the mix has them; an empty mix gives no piece.
    """
    return packing.pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality classifier", keep_good),
    ("exact deduplication", drop_copies),
    ("near-duplicate join", drop_near_copies),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage reads the table that the one before wrote."""
    docs = tables.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = tables.stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
