"""Per-comment text queries: each stage of the tokenizer over the whole comments table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


from forumlens.functions import text
from forumlens.sources import tables


def split_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, words``: lowercased body split on space, tab and newline runs."""
    return tables.comments(spark, data_dir).select("id", text.split_words("body").alias("words"))


def strip_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, text``: lowercased body with URLs removed to the end of their token."""
    return tables.comments(spark, data_dir).select("id", text.strip_urls("body").alias("text"))


def trim_punctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, tokens``: tokens after URL removal with edge punctuation stripped."""
    return tables.comments(spark, data_dir).select("id", text.trim_punctuation("body").alias("tokens"))


def split_clauses(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, clauses``: cleaned tokens grouped into clauses."""
    return tables.comments(spark, data_dir).select("id", text.split_clauses("body").alias("clauses"))


def _clauses(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.comments(spark, data_dir).select("id", text.split_clauses("body").alias("clauses"))


def comment_unigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, unigrams``: every cleaned word in text order."""
    return _clauses(spark, data_dir).select("id", text.unigrams("clauses").alias("unigrams"))


def comment_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, bigrams``: adjacent pairs inside one clause."""
    return _clauses(spark, data_dir).select("id", text.bigrams("clauses").alias("bigrams"))


def comment_trigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, trigrams``: adjacent triples inside one clause."""
    return _clauses(spark, data_dir).select("id", text.trigrams("clauses").alias("trigrams"))


def comment_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, grams``: unigrams, then bigrams, then trigrams of every comment body."""
    return text.with_grams(tables.comments(spark, data_dir).select("id", "body")).select("id", "grams")


def sql_text_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, grams, state, story_id`` computed through the registered SQL functions."""
    from forumlens.functions.sql_registry import register_sql_functions
    from forumlens.operators.states import state_name_list, state_names

    names = state_name_list(state_names(tables.map_states(spark, data_dir)))
    register_sql_functions(spark, names)
    view = "forumlens_comments_" + format(abs(hash(data_dir)), "x")
    tables.comments(spark, data_dir).createOrReplaceTempView(view)
    return spark.sql(
        f"SELECT id, sanitize(body) AS grams, isStates(author_flair_text) AS state, cutId(link_id) AS story_id FROM {view}"
    )


