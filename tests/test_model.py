import os
import random

import pytest
from pyspark.sql import functions as F

from forumlens.operators import model, split
from forumlens.plans import training_job


def _separable(spark, n=240):
    rnd = random.Random(11)
    rows = []
    for i in range(n):
        good = i % 2 == 0
        words = ["great", "love", "fine"] if good else ["awful", "hate", "bad"]
        body = " ".join(rnd.choice(words) for _ in range(4)) + " " + " ".join(rnd.choice(["the", "a", "it", "is"]) for _ in range(3))
        rows.append((f"c{i}", 1, body))
    comments = spark.createDataFrame(rows, "id string, retrieved_on long, body string")
    ann = spark.createDataFrame([(f"c{i}", "x", "b", "1" if i % 2 == 0 else "-1") for i in range(n)], "comment_id string, annotator string, batch string, label string")
    return ann, comments


def test_separable_data_is_learned_and_reload_scores_identically(spark, workdir):
    ann, comments = _separable(spark)
    result = training_job.train(ann, comments, min_df=5)
    try:
        assert result.terms == sorted(result.terms)
        for cls in model.CLASSES:
            assert result.cv[cls].chosen == 1.0 and result.cv[cls].chosen_auc > 0.95
        test = result.data.where(F.col("half") == "test")
        auc = model.auc_value(model.class_probability(result.cv["positive"].model, test), "positive", "p")
        assert auc > 0.95
        path = os.path.join(workdir, "m")
        model.save_pipeline(result.pipeline, path)
        reloaded = model.load_pipeline(path, spark.newSession())
        rows = comments.withColumn("grams", F.split("body", " "))
        a = model.pipeline_scorer(result.pipeline)(rows).select("id", F.col("p_pos").alias("a"), F.col("p_neg").alias("an"))
        b = model.pipeline_scorer(reloaded)(rows).select("id", "p_pos", "p_neg")
        d = a.join(b, "id").agg(F.max(F.abs(F.col("a") - F.col("p_pos"))), F.max(F.abs(F.col("an") - F.col("p_neg")))).first()
        assert d[0] == 0.0 and d[1] == 0.0
    finally:
        result.unpersist()


def test_coefficient_table_has_intercept_row(spark):
    ann, comments = _separable(spark, 120)
    terms, data = training_job.training_frame(ann, comments, min_df=5)
    try:
        m = model.train_classifier(data, "positive")
        t = model.coefficient_table(spark, m, terms)
        assert t.count() == len(terms) + 1 and t.where(F.col("term").isNull()).count() == 1
        w = {r.term: r.weight for r in t.collect()}
        assert w["great"] > 0 > w["awful"]
    finally:
        data.unpersist()


def test_empty_vocabulary_is_an_error(spark):
    ann, comments = _separable(spark, 20)
    with pytest.raises(ValueError, match="empty"):
        training_job.training_frame(ann, comments, min_df=1000)


def test_single_class_is_an_error(spark):
    df = spark.createDataFrame([(1,), (1,)], "positive int").withColumn("features", F.lit(None))
    with pytest.raises(ValueError, match="single class"):
        model.train_classifier(df, "positive")


def test_folds_are_disjoint_and_cover_ids(spark):
    df = spark.createDataFrame([(f"x{i}",) for i in range(500)], "id string")
    f = split.assign_folds(df, folds=5).collect()
    assert len({r.id for r in f}) == 500 and {r.fold for r in f} == set(range(5))


def test_top_weighted_terms_ranks_and_ties(spark):
    coefs = spark.createDataFrame(
        [("b", 0.5), ("a", 0.5), ("c", 0.1), ("d", -0.7), ("e", -0.7), ("f", 0.0), (None, 9.0)], "term string, weight double"
    )
    rows = [(r.direction, r.rank, r.term) for r in model.top_weighted_terms(coefs, 3).collect()]
    assert sorted(rows) == sorted([("up", 1, "a"), ("up", 2, "b"), ("up", 3, "c"), ("down", 1, "d"), ("down", 2, "e"), ("down", 3, "f")])
    assert model.top_weighted_terms(coefs, 20).count() == 12


def test_pipeline_scoring_stays_in_the_jvm(spark):
    ann, comments = _separable(spark, 80)
    terms, data = training_job.training_frame(ann, comments, min_df=5)
    try:
        m = {cls: model.train_classifier(data, cls) for cls in model.CLASSES}
        pipeline = model.sentiment_pipeline(model.vectorizer(terms), m)
        scored = model.pipeline_scorer(pipeline)(comments.withColumn("grams", F.split("body", " ")))
        plan = scored._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert {"p_pos", "p_neg"} <= set(scored.columns) and "features" not in scored.columns
    finally:
        data.unpersist()


def test_training_sends_one_vector_per_core_whatever_the_number_of_partitions(spark):
    cores = spark.sparkContext.defaultParallelism
    rows = spark.range(400).selectExpr("double(id % 2) AS y", "array(IF(id % 2 = 0, 'a', 'b')) AS grams").repartition(4 * cores)
    data = model.persist(model.vectorizer(["a", "b"]).transform(rows))
    data.count()
    spark.sparkContext.setJobGroup("one-vector-per-core", "training")
    try:
        model.train_classifier(data, "y")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        data.unpersist()
    status = spark.sparkContext.statusTracker()
    stages = [status.getStageInfo(s) for j in status.getJobIdsForGroup("one-vector-per-core") for s in status.getJobInfo(j).stageIds]
    # stages that were skipped read what earlier ones had stored
    tasks = [s.numTasks for s in stages if s and s.numCompletedTasks]
    assert tasks and max(tasks) <= cores
