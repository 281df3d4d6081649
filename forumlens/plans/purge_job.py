"""Honouring deletions: comments that the latest crawl shows as deleted leave the tables, and so do their labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.session import scratch_path
from forumlens.sources import tables

DELETED_BODIES = ("[deleted]", "[removed]")


def deleted_ids(comments: DataFrame) -> DataFrame:
    """``id`` of each comment whose latest copy has exactly a deletion marker as its body.

    Only a flag per copy is compared, so no text is shuffled.  A NULL body is no deletion.
    """
    gone = F.coalesce(F.col("body").isin(*DELETED_BODIES), F.lit(False))
    return comments.groupBy("id").agg(F.max_by(gone, "retrieved_on").alias("gone")).where("gone").select("id")


def run_purge_job(spark: SparkSession, data_dir: str, out: str, mode: str = "error") -> DataFrame:
    """Write ``comments.parquet`` and ``annotations.parquet`` without deleted comments under ``out``; returns the comments.

    Every copy of a deleted comment goes, earlier ones with their full text included, and
    every label that names it.  The tables under ``data_dir`` stay as they are, and running
    the job on its own output changes nothing.
    """
    comments, annotations = tables.read_table(spark, data_dir, "comments"), tables.annotations(spark, data_dir)
    # as a table its size is known before the joins are planned, so a short list costs no shuffle of the texts
    stored = scratch_path(spark, "deleted-ids")
    deleted_ids(comments).write.parquet(stored)
    gone = spark.read.schema("id string").parquet(stored)
    kept, labels = tables.table_path(out, "comments"), tables.table_path(out, "annotations")
    comments.join(gone, "id", "left_anti").select(comments.columns).write.mode(mode).parquet(kept)
    annotations.join(gone, annotations["comment_id"] == gone["id"], "left_anti").write.mode(mode).parquet(labels)
    return tables.read_table(spark, out, "comments")


def deletion_purge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The comments table after the purge, written with the labels table under the shared checkpoint folder."""
    return run_purge_job(spark, data_dir, scratch_path(spark, "purged-tables"))
