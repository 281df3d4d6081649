"""Queries over comments, stories and labels that build the fact and training rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.functions.scalar import epoch_to_day, strip_id_prefix
from forumlens.functions.text import with_grams
from forumlens.operators import facts, filters, labels, split, states, vocabulary
from forumlens.sources import tables


def _names(spark: SparkSession, data_dir: str) -> DataFrame:
    return states.state_names(tables.map_states(spark, data_dir))


def kept_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments without quote or sarcasm markers (and with a body), all columns."""
    return filters.kept_comments(tables.comments(spark, data_dir))


def story_id_from_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, link_id, story_id``: link id without its three-character prefix."""
    c = tables.comments(spark, data_dir)
    return c.select("id", "link_id", strip_id_prefix("link_id").alias("story_id"))


def flair_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, author_flair_text, state``: exact state name or ''."""
    c = tables.comments(spark, data_dir).select("id", "author_flair_text")
    return states.with_state(c, _names(spark, data_dir))


def comment_day(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    """``id, created_utc, day``: calendar day of the posting time."""
    c = tables.comments(spark, data_dir)
    return c.select("id", "created_utc", epoch_to_day("created_utc", tz).alias("day"))


def comment_story_facts(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    """Kept comments joined to every story row of their id, as fact rows."""
    c = tables.comments(spark, data_dir)
    hot = facts.hot_story_ids(c)
    return facts.comment_story_facts(c, tables.submissions(spark, data_dir), _names(spark, data_dir), tz, hot)


def labelled_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, raw_label, grams`` for every (label row, comment row) pair."""
    return labels.labelled_rows(tables.annotations(spark, data_dir), tables.comments(spark, data_dir))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, raw_label, positive, negative`` one-vs-rest targets."""
    rows = labels.labelled_rows(tables.annotations(spark, data_dir), tables.comments(spark, data_dir), with_text=False)
    return labels.one_vs_rest(rows)


def sentiment_vocabulary(spark: SparkSession, data_dir: str, min_df: int = vocabulary.MIN_DF) -> DataFrame:
    """``term, doc_count`` for terms in at least ``min_df`` labelled rows."""
    return vocabulary.fit_vocabulary(labelled_comments(spark, data_dir), min_df)


def labelled_term_vectors(spark: SparkSession, data_dir: str, min_df: int = vocabulary.MIN_DF) -> DataFrame:
    """``id, raw_label, terms``: sorted distinct vocabulary terms of each labelled row."""
    ann = tables.annotations(spark, data_dir)
    c = tables.comments(spark, data_dir)
    vocab = vocabulary.fit_vocabulary(labels.labelled_rows(ann, c), min_df)
    rows = with_grams(labels.labelled_comment_rows(ann, c))
    known = vocabulary.folded_known_terms(rows, vocab, ("id", "retrieved_on"))
    lab = ann.select(F.col("comment_id"), F.col("label").alias("raw_label"))
    joined = known.join(lab, F.col("id") == F.col("comment_id"))
    return facts.restore_copies(joined.select("id", "raw_label", "terms", "copies"))


def labelled_split(spark: SparkSession, data_dir: str, seed: int = split.SEED) -> DataFrame:
    """``id, raw_label, half``: seeded, partition-independent halves by comment id."""
    rows = labels.labelled_rows(tables.annotations(spark, data_dir), tables.comments(spark, data_dir), with_text=False)
    return split.split_halves(rows, "id", (0.5, 0.5), seed)


def corpus_term_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """``term, doc_count, occurrences`` over every kept comment row."""
    kept = filters.kept_comments(tables.comments(spark, data_dir)).select("body")
    return vocabulary.term_statistics(with_grams(kept))
