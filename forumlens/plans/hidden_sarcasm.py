"""Learning sarcasm from comments that carry the sarcasm marker, to find those that leave it out."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.functions.text import split_words, with_grams
from forumlens.operators import dedup, filters, model, split
from forumlens.session import scratch_path
from forumlens.sources import tables

#: Width of the hashed term vectors, which bounds every model whatever the number of distinct terms.
FEATURES = 1 << 18
REG_PARAM = 0.1


def with_unmarked_terms(comments: DataFrame) -> DataFrame:
    """Add ``marked``, ``text`` (the lowercased words without the marker) and ``terms``, which the models learn from.

    A comment is marked when one of its words is the marker.  ``terms`` are the words as
    written, since punctuation can tell sarcasm, and the n-grams.
    """
    rows = comments.withColumn("__words", split_words("body"))
    rows = rows.withColumn("marked", F.array_contains("__words", filters.SARCASM_MARKER))
    rows = rows.withColumn("__words", F.array_remove("__words", filters.SARCASM_MARKER)).withColumn("text", F.array_join("__words", " "))
    return with_grams(rows, "text", "__grams").withColumn("terms", F.concat("__words", "__grams")).drop("__words", "__grams")


def sarcasm_probabilities(comments: DataFrame, model_dir: str, folds: int = model.FOLDS) -> DataFrame:
    """``id, marked, p_sarcasm`` per comment, and a model of all of them saved to ``model_dir``.

    The latest copy of each comment counts, unless its body is NULL or a quote.  Marked
    comments are the examples, all others the counterexamples.  No comment is scored by a
    model that has seen it or another comment of the same words: these share one of
    ``folds`` folds.  Where all comments of the other folds are alike, their share of marked
    ones, 0 or 1, is the probability.

    The saved pipeline scores new rows of ``with_unmarked_terms``.  Raises ValueError when
    no comment or every comment is marked.
    """
    latest = filters.drop_quotes(dedup.latest_copy(comments.select("id", "retrieved_on", "body")))
    hashing = HashingTF(numFeatures=FEATURES, binary=True, inputCol="terms", outputCol="features")
    rows = split.assign_folds(with_unmarked_terms(latest), "text", folds)
    rows = hashing.transform(rows).select("id", F.col("marked").cast("int").alias("marked"), "fold", "features")
    # as a Parquet table the term vectors take a fraction of their size in memory
    path = scratch_path(rows.sparkSession, "sarcasm-terms")
    rows.write.parquet(path)
    rows = rows.sparkSession.read.schema(rows.schema).parquet(path)

    counts = {r["fold"]: (r["n"], r["k"]) for r in rows.groupBy("fold").agg(F.count("*").alias("n"), F.sum("marked").alias("k")).collect()}
    total, marked = (sum(c[i] for c in counts.values()) for i in (0, 1))
    if marked in (0, total):
        raise ValueError(f"sarcasm cannot be learned: {marked} of {total} comments carry the marker")

    def scored(fold: int) -> DataFrame:
        n, k = counts[fold]
        own, others = rows.where(F.col("fold") == fold), rows.where(F.col("fold") != fold)
        if marked - k in (0, total - n):
            return own.withColumn("p_sarcasm", F.lit(float(marked > k)))
        return model.class_probability(model.train_classifier(others, "marked", REG_PARAM), own, "p_sarcasm")

    # each training keeps a copy of its rows in memory or on disk, so no more than two run at once
    with ThreadPoolExecutor(max_workers=2) as pool:
        whole = pool.submit(model.train_classifier, rows, "marked", REG_PARAM)
        parts = list(pool.map(scored, sorted(counts)))
    model.save_pipeline(PipelineModel([hashing, whole.result()]), model_dir)

    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    return found.select("id", F.col("marked").cast("boolean").alias("marked"), "p_sarcasm")


def hidden_sarcasm_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate all comments by how sarcastic they read, with the model for new comments in the shared checkpoint folder."""
    return sarcasm_probabilities(tables.comments(spark, data_dir), scratch_path(spark, "sarcasm-model"))
