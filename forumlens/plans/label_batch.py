"""Choosing the comments to label next: those whose flag the saved classifiers are least sure of."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumlens.functions.text import with_grams
from forumlens.operators import facts, filters, model
from forumlens.plans import training_job
from forumlens.session import cut_lineage, scratch_path
from forumlens.sources import tables

BATCH_SIZE = 1000


def most_doubtful(comments: DataFrame, annotations: DataFrame, scorer: Callable[[DataFrame], DataFrame], k: int = BATCH_SIZE) -> DataFrame:
    """``rank, id, body, p_pos, p_neg, doubt`` of the ``k`` unlabelled comments nearest to a flag threshold.

    The latest copy of each comment counts, and must pass the quote and sarcasm filters.
    Comments with the same body are one candidate, the smallest id.  ``scorer`` adds
    ``p_pos, p_neg`` to rows with ``grams``; ``doubt`` is the distance to the nearer
    threshold, equal ones ordered by id.

    Every copy is scored where it is read, so that only digests and scores are shuffled;
    the bodies are fetched for the chosen few.
    """
    body = F.col("body")
    kept = F.coalesce(~filters.is_quote(body) & ~filters.is_sarcasm(body), F.lit(False))
    copies = comments.select("id", "retrieved_on", F.when(kept, body).alias("body"))
    scored = scorer(with_grams(copies)).select("id", "retrieved_on", F.sha2("body", 256).alias("digest"), "p_pos", "p_neg")
    latest = scored.groupBy("id").agg(F.max_by(F.struct("digest", "p_pos", "p_neg"), "retrieved_on").alias("latest")).select("id", "latest.*")
    labelled = annotations.select(F.col("comment_id").alias("id")).distinct()
    candidates = latest.where("digest IS NOT NULL").join(labelled, "id", "left_anti")
    texts = candidates.groupBy("digest").agg(F.min("id").alias("id"), F.min("p_pos").alias("p_pos"), F.min("p_neg").alias("p_neg"))
    doubt = F.least(F.abs(F.col("p_pos") - facts.POSITIVE_THRESHOLD), F.abs(F.col("p_neg") - facts.NEGATIVE_THRESHOLD))
    chosen = cut_lineage(texts.select("id", "p_pos", "p_neg", doubt.alias("doubt")).orderBy("doubt", "id").limit(k))
    bodies = comments.join(F.broadcast(chosen.select("id")), "id", "left_semi").groupBy("id").agg(F.max_by("body", "retrieved_on").alias("body"))
    # the window numbers the chosen rows only
    rank = F.row_number().over(Window.orderBy("doubt", "id"))
    return chosen.join(bodies, "id").select(rank.alias("rank"), "id", "body", "p_pos", "p_neg", "doubt")


def next_label_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the classifiers, load them again and pick the next comments to label."""
    model_dir = scratch_path(spark, "sentiment-model")
    training_job.run_training_job(spark, data_dir, model_dir)
    scorer = model.pipeline_scorer(model.load_pipeline(model_dir, spark))
    return most_doubtful(tables.comments(spark, data_dir), tables.annotations(spark, data_dir), scorer)
