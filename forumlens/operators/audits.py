"""Data-quality audits: label balance and conflicts, unmatched rows, flair resolution, duplicates, volumes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.functions.scalar import epoch_to_day, strip_id_prefix
from forumlens.operators import joins
from forumlens.operators.filters import is_quote, is_sarcasm
from forumlens.operators.labels import clean_label
from forumlens.operators.states import with_state


def label_distribution(annotations: DataFrame) -> DataFrame:
    """``label, rows, comments`` per raw label text (NULL its own group)."""
    return annotations.groupBy("label").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("comment_id").alias("comments")
    )


def annotation_conflicts(annotations: DataFrame) -> DataFrame:
    """``comment_id, labels, rows`` for comments with two or more distinct well-formed labels."""
    wf = annotations.select("comment_id", clean_label("label").alias("lab")).where(F.col("lab").isNotNull())
    g = wf.groupBy("comment_id").agg(F.array_sort(F.collect_set("lab")).alias("labels"), F.count(F.lit(1)).alias("rows"))
    return g.where(F.size("labels") >= 2)


def _ids(df: DataFrame, col: str, alias: str) -> DataFrame:
    return df.select(F.col(col).alias(alias)).where(F.col(alias).isNotNull()).distinct()


def unmatched_annotations(annotations: DataFrame, comments: DataFrame) -> DataFrame:
    """Label rows naming no comment id (header line included), all four columns."""
    return annotations.join(_ids(comments, "id", "__cid"), F.col("comment_id") == F.col("__cid"), "left_anti")


def orphan_comments(comments: DataFrame, submissions: DataFrame) -> DataFrame:
    """``id, link_id, created_utc`` of comments whose link id is NULL or names no story."""
    c = comments.select("id", "link_id", "created_utc", strip_id_prefix("link_id").alias("__sid"))
    return joins.skew_aware_join(c, _ids(submissions, "id", "__story"), "__sid", "__story", "left_anti", salt_cols=("id",)).drop("__sid")


def flair_resolution_summary(comments: DataFrame, names: DataFrame) -> DataFrame:
    """``flair, state, rows``: how each raw flair text resolves, with its row count."""
    g = comments.groupBy(F.col("author_flair_text").alias("flair")).agg(F.count(F.lit(1)).alias("rows"))
    return with_state(g, names, flair_col="flair").select("flair", "state", "rows")


def duplicate_story_ids(submissions: DataFrame) -> DataFrame:
    """``id, copies, distinct_crawls, min_score, max_score`` of story ids with several rows."""
    g = submissions.groupBy("id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct("retrieved_on").alias("distinct_crawls"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
    )
    return g.where(F.col("copies") > 1)


def with_story_presence(comments: DataFrame, submissions: DataFrame) -> DataFrame:
    """Add ``has_story``: the link id (minus prefix) names at least one story row."""
    c = comments.withColumn("__sid", strip_id_prefix("link_id"))
    s = _ids(submissions, "id", "__story").withColumn("__hit", F.lit(True))
    j = joins.skew_aware_join(c, s, "__sid", "__story", "left", salt_cols=comments.columns)
    return j.withColumn("has_story", F.coalesce(F.col("__hit"), F.lit(False))).drop("__sid", "__story", "__hit")


def dropped_comment_summary(comments: DataFrame, submissions: DataFrame) -> DataFrame:
    """``reason, rows``: first matching drop reason of every comment row, or ``kept``."""
    c = with_story_presence(comments.select("body", "link_id"), submissions)
    b = F.col("body")
    reason = (
        F.when(b.isNull(), "null_body")
        .when(is_quote(b), "quote")
        .when(is_sarcasm(b), "sarcasm")
        .when(~F.col("has_story"), "no_story")
        .otherwise("kept")
    )
    return c.groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("rows"))


def daily_comment_volume(comments: DataFrame, facts: DataFrame, tz: str = "UTC") -> DataFrame:
    """``day, raw_rows, distinct_ids, kept_rows, fact_rows`` per posting day."""
    b = F.col("body")
    kept = (b.isNotNull() & ~is_quote(b) & ~is_sarcasm(b)).cast("long")
    raw = comments.groupBy(epoch_to_day("created_utc", tz).alias("day")).agg(
        F.count(F.lit(1)).alias("raw_rows"), F.countDistinct("id").alias("distinct_ids"), F.sum(kept).alias("kept_rows")
    )
    per_day = facts.groupBy("day").agg(F.count(F.lit(1)).alias("fact_rows"))
    j = raw.join(per_day, "day", "left")
    return j.select("day", "raw_rows", "distinct_ids", "kept_rows", F.coalesce("fact_rows", F.lit(0)).cast("long").alias("fact_rows"))
