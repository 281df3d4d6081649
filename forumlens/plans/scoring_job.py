"""The scoring job: saved pipeline + comments + stories in, flagged fact table out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumlens.operators import facts, model, states
from forumlens.sources import tables


def scored_corpus(
    spark: SparkSession,
    data_dir: str,
    pipeline,
    tz: str = "UTC",
    pos_threshold: float = facts.POSITIVE_THRESHOLD,
    neg_threshold: float = facts.NEGATIVE_THRESHOLD,
) -> DataFrame:
    """Every kept comment joined to its stories and scored by ``pipeline`` (lazy)."""
    c = tables.comments(spark, data_dir)
    names = states.state_names(tables.map_states(spark, data_dir))
    return facts.model_scored_facts(
        c, tables.submissions(spark, data_dir), names, model.pipeline_scorer(pipeline), tz, facts.hot_story_ids(c), pos_threshold, neg_threshold
    )


def run_scoring_job(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    out_path: str,
    mode: str = "error",
    pos_threshold: float = facts.POSITIVE_THRESHOLD,
    neg_threshold: float = facts.NEGATIVE_THRESHOLD,
) -> DataFrame:
    """Load the saved pipeline once, score the corpus once, write the facts as Parquet and return that table."""
    pipeline = model.load_pipeline(model_dir, spark)
    scored = scored_corpus(spark, data_dir, pipeline, pos_threshold=pos_threshold, neg_threshold=neg_threshold)
    scored.select(*facts.SCORED_COLUMNS).write.mode(mode).parquet(out_path)
    return spark.read.parquet(out_path)
