"""Retraining when a new batch of labels arrives: a saved model gives way only to a better one."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.operators import labels, metrics, model, split, vocabulary
from forumlens.session import scratch_path
from forumlens.sources import model_store, tables

SCHEMA = "class string, new_batch string, current_rows long, candidate_rows long, current_auc double, candidate_auc double, replaced boolean"


def fit_classifiers(rows: DataFrame, min_df: int = vocabulary.MIN_DF) -> dict[str, PipelineModel]:
    """Per class a pipeline of the vocabulary of all ``rows`` and a classifier that learns from their train half.

    ``rows`` needs ``grams, half`` and the targets.  A class whose train half holds only
    one target value gets no model.
    """
    terms = vocabulary.fit_vocabulary(rows, min_df)
    if terms.isEmpty():
        return {}
    vectorizer = model.vectorizer(model.vocabulary_list(terms))
    train = model.persist(vectorizer.transform(rows.where("half = 'train'")).select("features", *model.CLASSES))
    try:
        found = train.agg(*[F.countDistinct(cls).alias(cls) for cls in model.CLASSES]).first()
        return {cls: PipelineModel([vectorizer, model.train_classifier(train, cls)]) for cls in model.CLASSES if found[cls] == 2}
    finally:
        train.unpersist()


def test_auc(fitted: PipelineModel | None, rows: DataFrame, cls: str) -> float | None:
    """AUC of a fitted pipeline on the test half of ``rows``; None without a model or with one target value only."""
    if fitted is None:
        return None
    vectorizer, classifier = fitted.stages
    return metrics.auc_value(model.class_probability(classifier, vectorizer.transform(rows.where("half = 'test'"))), cls, "p")


def replace_if_better(
    spark: SparkSession, store: str, cls: str, candidate: PipelineModel | None, rows: DataFrame
) -> tuple[float | None, float | None, bool]:
    """Measure the saved model and the candidate on the same test rows and publish the candidate if it ranks them better.

    Returns both AUCs and whether the candidate is now the saved model.  Without a saved
    model any candidate is published.
    """
    current = model_store.load_current(spark, store, cls)
    before, after = test_auc(current, rows, cls), test_auc(candidate, rows, cls)
    replaced = candidate is not None and (current is None or (after is not None and (before is None or after > before)))
    if replaced:
        model_store.publish(spark, store, cls, candidate)
    return before, after, replaced


def run_model_update(spark: SparkSession, annotations: DataFrame, comments: DataFrame, store: str, min_df: int = vocabulary.MIN_DF) -> DataFrame:
    """Train on the labels before the newest batch and save, then retrain on all and replace what got better.

    The newest batch is the greatest ``batch`` text among labels that name a comment.  One row
    per class: ``class, new_batch, current_rows, candidate_rows, current_auc, candidate_auc,
    replaced``.
    """
    rows = labels.one_vs_rest(split.split_halves(labels.labelled_rows(annotations, comments, carry=["batch"])))
    rows = model.persist(rows)
    try:
        newest = rows.agg(F.max("batch")).first()[0]
        earlier = rows.where(~F.col("batch").eqNullSafe(newest))
        counts = earlier.count(), rows.count()
        if counts[0]:
            for cls, fitted in fit_classifiers(earlier, min_df).items():
                model_store.publish(spark, store, cls, fitted)
        candidates = fit_classifiers(rows, min_df)
        found = [(cls, newest, *counts, *replace_if_better(spark, store, cls, candidates.get(cls), rows)) for cls in model.CLASSES]
    finally:
        rows.unpersist()
    return spark.createDataFrame(found, SCHEMA)


def model_update_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update both saved classifiers with the newest label batch, in a new store under the shared checkpoint folder."""
    return run_model_update(spark, tables.annotations(spark, data_dir), tables.comments(spark, data_dir), scratch_path(spark, "model-store"))
