"""Queries about training, evaluating, saving and reloading the sentiment classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.functions.text import with_grams
from forumlens.operators import facts, filters, model, states
from forumlens.plans import scoring_job, training_job
from forumlens.session import scratch_path
from forumlens.sources import tables

TOP_TERMS = 20


def _plain_classifiers(spark: SparkSession, data_dir: str, classes=model.CLASSES):
    terms, data = training_frame_for(spark, data_dir)
    try:
        train_half = data.where(F.col("half") == "train")
        return terms, {cls: model.train_classifier(train_half, cls) for cls in classes}
    finally:
        data.unpersist()


def training_frame_for(spark: SparkSession, data_dir: str):
    return training_job.training_frame(tables.annotations(spark, data_dir), tables.comments(spark, data_dir))


def _coefficients(spark: SparkSession, data_dir: str, cls: str) -> DataFrame:
    terms, models = _plain_classifiers(spark, data_dir, (cls,))
    return model.coefficient_table(spark, models[cls], terms)


def train_positive_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """``term, weight`` (NULL term = intercept) of the positive classifier trained on the train half."""
    return _coefficients(spark, data_dir, "positive")


def train_negative_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """``term, weight`` (NULL term = intercept) of the negative classifier trained on the train half."""
    return _coefficients(spark, data_dir, "negative")


def cross_validated_training(spark: SparkSession, data_dir: str, reg_grid=(model.REG_PARAM,)) -> DataFrame:
    """``class, reg_param, mean_auc, chosen`` of the k-fold search for each class."""
    result = training_job.train(tables.annotations(spark, data_dir), tables.comments(spark, data_dir), reg_grid=reg_grid)
    try:
        rows = [(cls, reg, auc, reg == result.cv[cls].chosen) for cls in model.CLASSES for reg, auc in result.cv[cls].results]
    finally:
        result.unpersist()
    schema = "class STRING, reg_param DOUBLE, mean_auc DOUBLE, chosen BOOLEAN"
    return spark.createDataFrame(rows, schema)


def holdout_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """``class, n_rows, n_positive, auc`` of the cross-validated models on the held-out half."""
    result = training_job.train(tables.annotations(spark, data_dir), tables.comments(spark, data_dir))
    try:
        test = result.data.where(F.col("half") == "test")
        scored = test
        for cls in model.CLASSES:
            scored = model.class_probability(result.cv[cls].model, scored, f"p_{model.SUFFIX[cls]}")
        rows = model.holdout_auc(scored).collect()
        return spark.createDataFrame(rows, "class STRING, n_rows BIGINT, n_positive BIGINT, auc DOUBLE")
    finally:
        result.unpersist()


def top_model_terms(spark: SparkSession, data_dir: str, k: int = TOP_TERMS) -> DataFrame:
    """``class, direction, rank, term, weight``: the k largest and k most negative weights per classifier."""
    terms, models = _plain_classifiers(spark, data_dir)
    out = None
    for cls in model.CLASSES:
        top = model.top_weighted_terms(model.coefficient_table(spark, models[cls], terms), k)
        top = top.select(F.lit(cls).alias("class"), "*")
        out = top if out is None else out.unionByName(top)
    return out


def sentiment_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save the pipeline under the shared checkpoint folder and return the per-class summary."""
    return training_job.run_training_job(spark, data_dir, scratch_path(spark, "sentiment-model"))


def corpus_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a pipeline, then load it and write the scored facts; returns the written table."""
    model_dir = scratch_path(spark, "sentiment-model")
    training_job.run_training_job(spark, data_dir, model_dir)
    return scoring_job.run_scoring_job(spark, data_dir, model_dir, scratch_path(spark, "scored-facts"))


def model_reload_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """``class, n_rows, max_abs_diff`` between in-memory and reloaded-pipeline probabilities over all facts."""
    result = training_job.train(tables.annotations(spark, data_dir), tables.comments(spark, data_dir))
    try:
        model_dir = scratch_path(spark, "sentiment-model")
        model.save_pipeline(result.pipeline, model_dir)
        reloaded = model.load_pipeline(model_dir, spark.newSession())
        c = tables.comments(spark, data_dir)
        names = states.state_names(tables.map_states(spark, data_dir))
        kept = filters.kept_comments(c).select("id", "link_id", "body", "author_flair_text", "created_utc", "score")
        rows = with_grams(facts.comment_side(kept, names))
        a = model.pipeline_scorer(result.pipeline)(rows).withColumnRenamed("p_pos", "a_pos").withColumnRenamed("p_neg", "a_neg")
        b = model.pipeline_scorer(reloaded)(a)
        joined = facts.join_stories(b.select("id", "story_id", "a_pos", "a_neg", "p_pos", "p_neg"), tables.submissions(spark, data_dir))
        agg = joined.agg(
            F.count(F.lit(1)).alias("n"),
            F.max(F.abs(F.col("a_pos") - F.col("p_pos"))).alias("d_pos"),
            F.max(F.abs(F.col("a_neg") - F.col("p_neg"))).alias("d_neg"),
        ).first()
    finally:
        result.unpersist()
    rows_out = [("positive", agg["n"], float(agg["d_pos"] or 0.0)), ("negative", agg["n"], float(agg["d_neg"] or 0.0))]
    return spark.createDataFrame(rows_out, "class STRING, n_rows BIGINT, max_abs_diff DOUBLE")
