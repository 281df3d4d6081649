"""Do the votes for a comment or its story help to tell its sentiment?  The same classifiers with and without them."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.functions.scalar import strip_id_prefix
from forumlens.operators import facts, labels, metrics, model, split, vocabulary
from forumlens.sources import tables

#: Numeric features beside the term vector, by the name of the feature set.
FEATURE_SETS = {
    "text": [],
    "text+comment_score": ["comment_score"],
    "text+story_score": ["story_score"],
    "text+both": ["comment_score", "story_score"],
}


def compare_feature_sets(annotations: DataFrame, comments: DataFrame, submissions: DataFrame, min_df: int = vocabulary.MIN_DF) -> DataFrame:
    """``class, features, rows, auc, gain`` for each class and feature set, on one split of the same rows.

    Rows are labelled comments with each row of their story.  ``gain`` is the test AUC less
    that of the text alone.
    """
    labelled = model.persist(labels.labelled_rows(annotations, comments, carry=["link_id", "score"]))
    vectorizer = model.vectorizer(model.vocabulary_list(vocabulary.fit_vocabulary(labelled, min_df)), output_col="terms")
    targets = labels.one_vs_rest(split.split_halves(labelled)).withColumnRenamed("score", "comment_score")
    joined = facts.join_stories(targets.withColumn("story_id", strip_id_prefix("link_id")), submissions)
    rows = model.persist(vectorizer.transform(joined).select("terms", "comment_score", "story_score", "half", *model.CLASSES))
    n = rows.count()
    labelled.unpersist()

    def auc(task: tuple[str, str]) -> float | None:
        cls, features = task
        data = VectorAssembler(inputCols=["terms", *FEATURE_SETS[features]], outputCol="features").transform(rows)
        classifier = model.train_classifier(data.where("half = 'train'"), cls)
        return metrics.auc_value(model.class_probability(classifier, data.where("half = 'test'")), cls, "p")

    tasks = [(cls, features) for cls in model.CLASSES for features in FEATURE_SETS]
    try:
        with ThreadPoolExecutor(max_workers=len(FEATURE_SETS)) as pool:
            aucs = dict(zip(tasks, pool.map(auc, tasks), strict=True))
    finally:
        rows.unpersist()

    def gain(cls: str, features: str) -> float | None:
        one, text = aucs[cls, features], aucs[cls, "text"]
        return None if one is None or text is None else one - text

    found = [(cls, features, n, aucs[cls, features], gain(cls, features)) for cls, features in tasks]
    return annotations.sparkSession.createDataFrame(found, "class string, features string, rows long, auc double, gain double")


def score_feature_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test AUC of both classifiers with comment score, story score, both or neither as features."""
    return compare_feature_sets(tables.annotations(spark, data_dir), tables.comments(spark, data_dir), tables.submissions(spark, data_dir))
