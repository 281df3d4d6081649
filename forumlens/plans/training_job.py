"""The training job: labels and comments in, vocabulary plus two cross-validated classifiers out.

Steps: labelled rows (every label x comment pair) -> n-grams -> vocabulary of
terms in at least ``min_df`` rows (fitted before any split) -> one-vs-rest
targets -> seeded halves and folds by comment id -> per class, k-fold
cross-validation over the penalty grid and a refit on the whole training
half -> one saved ``PipelineModel`` (vocabulary + both classifiers).
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forumlens.operators import labels, model, split, vocabulary
from forumlens.sources import tables


@dataclass
class TrainingResult:
    terms: list[str]
    data: DataFrame
    cv: dict[str, model.CrossValidation]
    pipeline: PipelineModel
    rows: int

    def unpersist(self) -> None:
        self.data.unpersist()


def training_frame(
    annotations: DataFrame,
    comments: DataFrame,
    min_df: int = vocabulary.MIN_DF,
    seed: int = split.SEED,
    folds: int = model.FOLDS,
) -> tuple[list[str], DataFrame]:
    """Sorted vocabulary and the persisted training rows ``id, raw_label, positive, negative, half, fold, features``."""
    rows = model.persist(labels.labelled_rows(annotations, comments))
    terms = model.vocabulary_list(vocabulary.fit_vocabulary(rows, min_df))
    vec = model.vectorizer(terms)
    data = labels.one_vs_rest(split.assign_folds(split.split_halves(rows, "id", (0.5, 0.5), seed), "id", folds, seed))
    data = model.persist(vec.transform(data).select("id", "raw_label", "positive", "negative", "half", "fold", "features"))
    data.count()
    rows.unpersist()
    return terms, data


def train(
    annotations: DataFrame,
    comments: DataFrame,
    min_df: int = vocabulary.MIN_DF,
    reg_grid: Sequence[float] = (model.REG_PARAM,),
    folds: int = model.FOLDS,
    max_iter: int = model.MAX_ITER,
    seed: int = split.SEED,
) -> TrainingResult:
    """Fit the vocabulary and both cross-validated classifiers; nothing is saved."""
    terms, data = training_frame(annotations, comments, min_df, seed, folds)
    n = data.count()
    train_half = data.where(F.col("half") == "train")
    with ThreadPoolExecutor(max_workers=len(model.CLASSES)) as pool:
        futures = {
            cls: pool.submit(model.cross_validate, train_half, cls, reg_grid, folds, "fold", max_iter, folds) for cls in model.CLASSES
        }
        cvs = {cls: f.result() for cls, f in futures.items()}
    pipeline = model.sentiment_pipeline(model.vectorizer(terms), {cls: cvs[cls].model for cls in model.CLASSES})
    return TrainingResult(terms, data, cvs, pipeline, n)


def summary(spark: SparkSession, result: TrainingResult) -> DataFrame:
    """``class, vocabulary_size, train_rows, test_rows, cv_auc, test_auc``."""
    halves = {r["half"]: r["n"] for r in result.data.groupBy("half").agg(F.count(F.lit(1)).alias("n")).collect()}
    test = result.data.where(F.col("half") == "test")
    rows = []
    for cls in model.CLASSES:
        scored = model.class_probability(result.cv[cls].model, test)
        rows.append(
            (
                cls,
                len(result.terms),
                halves.get("train", 0),
                halves.get("test", 0),
                result.cv[cls].chosen_auc,
                model.auc_value(scored, cls, "p"),
            )
        )
    schema = T.StructType(
        [
            T.StructField("class", T.StringType()),
            T.StructField("vocabulary_size", T.LongType()),
            T.StructField("train_rows", T.LongType()),
            T.StructField("test_rows", T.LongType()),
            T.StructField("cv_auc", T.DoubleType()),
            T.StructField("test_auc", T.DoubleType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def run_training_job(spark: SparkSession, data_dir: str, model_dir: str, overwrite: bool = False, **params) -> DataFrame:
    """Train on the tables under ``data_dir``, save the pipeline to ``model_dir``, return the summary."""
    result = train(tables.annotations(spark, data_dir), tables.comments(spark, data_dir), **params)
    try:
        model.save_pipeline(result.pipeline, model_dir, overwrite)
        return summary(spark, result)
    finally:
        result.unpersist()
