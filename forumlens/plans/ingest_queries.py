"""Ingest jobs over the crawled tables, writing under the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumlens.session import scratch_path
from forumlens.sources import ingest, tables


def comment_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest valid copy of each comment with its ``day``, as written to a day-partitioned table."""
    raw = tables.read_table(spark, data_dir, "comments")
    table, quarantine = scratch_path(spark, "comments-table"), scratch_path(spark, "comments-quarantine")
    return ingest.run_comment_ingest(raw, table, quarantine)


def submission_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest copy of each story, as written to the stories table."""
    raw = tables.read_table(spark, data_dir, "submissions")
    table = scratch_path(spark, "stories-table")
    return ingest.run_submission_ingest(raw, table)


def annotation_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed labels as integers, read by position from the label table."""
    raw = spark.read.parquet(tables.table_path(data_dir, "annotations"))
    table, quarantine = scratch_path(spark, "labels-table"), scratch_path(spark, "labels-quarantine")
    return ingest.run_annotation_ingest(raw, table, quarantine)
