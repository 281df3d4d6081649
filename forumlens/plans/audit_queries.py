"""Audit queries over the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumlens.operators import audits, facts, states, threads
from forumlens.sources import tables


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.label_distribution(tables.annotations(spark, data_dir))


def annotation_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.annotation_conflicts(tables.annotations(spark, data_dir))


def unmatched_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.unmatched_annotations(tables.annotations(spark, data_dir), tables.read_table(spark, data_dir, "comments"))


def orphan_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.orphan_comments(tables.comments(spark, data_dir), tables.submissions(spark, data_dir))


def flair_resolution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    names = states.state_names(tables.map_states(spark, data_dir))
    return audits.flair_resolution_summary(tables.read_table(spark, data_dir, "comments"), names)


def duplicate_story_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.duplicate_story_ids(tables.submissions(spark, data_dir))


def daily_comment_volume(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    c = tables.comments(spark, data_dir)
    names = states.state_names(tables.map_states(spark, data_dir))
    f = facts.comment_story_facts(c, tables.submissions(spark, data_dir), names, tz, facts.hot_story_ids(c))
    return audits.daily_comment_volume(c, f, tz)


def dropped_comment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.dropped_comment_summary(tables.comments(spark, data_dir), tables.submissions(spark, data_dir))


def comment_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, top_id, depth``: the top-level comment and reply depth of every comment."""
    return threads.comment_threads(tables.read_table(spark, data_dir, "comments"))
