"""Whole-corpus n-gram statistics over kept comments: distinct count, frequent terms, vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumlens.functions.text import with_grams
from forumlens.operators import filters, sketches
from forumlens.sources import tables


def _kept_grams(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_grams(filters.kept_comments(tables.comments(spark, data_dir)).select("body")).select("grams")


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_terms(_kept_grams(spark, data_dir))


def approx_frequent_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.frequent_terms(_kept_grams(spark, data_dir))


def approx_corpus_vocabulary(spark: SparkSession, data_dir: str, min_df: int = 10) -> DataFrame:
    return sketches.vocabulary_estimate(_kept_grams(spark, data_dir), min_df)
