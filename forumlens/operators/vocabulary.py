"""Vocabulary and document frequencies of n-grams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.operators.joins import join_terms

MIN_DF = 10


def distinct_terms(df: DataFrame, grams_col: str = "grams", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per (row, distinct term of its grams).

    ``explode_outer`` plus a NULL filter rather than ``explode``, so that the
    optimizer does not copy the tokenizer into an inferred size filter.
    """
    e = df.select(*keep, F.explode_outer(F.array_distinct(F.col(grams_col))).alias("term"))
    return e.where(F.col("term").isNotNull())


def document_frequency(df: DataFrame, grams_col: str = "grams") -> DataFrame:
    """``term, doc_count``: rows whose grams contain the term (each row counts once)."""
    return distinct_terms(df, grams_col).groupBy("term").agg(F.count(F.lit(1)).alias("doc_count"))


def term_statistics(df: DataFrame, grams_col: str = "grams") -> DataFrame:
    """``term, doc_count, occurrences`` over all rows of ``df``, in one pass.

    Each row's grams are sorted and every occurrence is tagged with whether it
    is the first of its term in the row; one explode and one partial
    aggregate over the term then carry both counts.
    """
    sorted_df = df.select(F.array_sort(F.col(grams_col)).alias("__sorted"))
    tagged = F.transform(
        F.col("__sorted"),
        lambda x, i: F.struct(x.alias("term"), ((i == 0) | (x != F.col("__sorted")[i - 1])).cast("long").alias("first")),
    )
    e = sorted_df.select(F.explode_outer(tagged).alias("__t")).where(F.col("__t").isNotNull())
    return e.groupBy(F.col("__t.term").alias("term")).agg(
        F.sum("__t.first").alias("doc_count"), F.count(F.lit(1)).alias("occurrences")
    )


def fit_vocabulary(df: DataFrame, min_df: int = MIN_DF, grams_col: str = "grams") -> DataFrame:
    """Terms found in at least ``min_df`` rows: ``term, doc_count``."""
    return document_frequency(df, grams_col).where(F.col("doc_count") >= F.lit(min_df))


def folded_known_terms(rows: DataFrame, vocabulary: DataFrame, group_cols: tuple[str, ...], grams_col: str = "grams") -> DataFrame:
    """Per group of identical rows: ``group_cols``, ``copies`` and ``terms`` (sorted distinct vocabulary terms).

    ``rows`` may hold identical copies of a row
    (same ``group_cols``); ``copies`` counts them through the position-0 mark
    of ``posexplode_outer``, so no text column has to be deduplicated first.
    """
    pairs = rows.select(*group_cols, F.posexplode_outer(F.array_distinct(F.col(grams_col))).alias("__pos", "__term"))
    pairs = join_terms(pairs, vocabulary, ["doc_count"])
    first = F.when(F.col("__pos").isNull() | (F.col("__pos") == 0), F.lit(1)).otherwise(F.lit(0))
    known = F.when(F.col("doc_count").isNotNull(), F.col("__term"))
    return pairs.groupBy(*group_cols).agg(
        F.sum(first).cast("long").alias("copies"), F.array_sort(F.array_distinct(F.collect_list(known))).alias("terms")
    )
