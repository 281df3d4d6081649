"""Model updates, the next labels, feature trials, thresholds and rate drivers, on small rows made up for the tests."""

import os
import random

from pyspark.sql import functions as F

from forumlens.operators import drivers, metrics
from forumlens.plans import feature_trial, label_batch, model_update
from forumlens.sources import model_store

ANNOTATIONS = "comment_id string, annotator string, batch string, label string"


def labelled(spark, wrong_first_batch):
    """400 comments whose words tell their label; labels of batch 1 may be turned round."""
    rng = random.Random(5)
    texts, marks = [], []
    for i in range(400):
        good, batch = i % 2 == 0, "1" if i < 200 else "2"
        body = " ".join(rng.choice(["great", "love", "fine"] if good else ["awful", "hate", "bad"]) for _ in range(4))
        texts.append((f"c{i}", 1, body, "t3_s", 100 if good else 0))
        marks.append((f"c{i}", "x", batch, "1" if good != (wrong_first_batch and batch == "1" and i % 5 > 0) else "-1"))
    return spark.createDataFrame(marks, ANNOTATIONS), spark.createDataFrame(texts, "id string, retrieved_on long, body string, link_id string, score long")


def test_a_saved_model_gives_way_only_to_a_better_one(spark, workdir):
    annotations, comments = labelled(spark, wrong_first_batch=True)
    store = os.path.join(workdir, "store")
    found = model_update.run_model_update(spark, annotations, comments, store, min_df=5).collect()
    assert [(r["class"], r.new_batch, r.current_rows, r.candidate_rows) for r in found] == [("positive", "2", 200, 400), ("negative", "2", 200, 400)]
    for r in found:
        assert r.replaced == (r.candidate_auc > r.current_auc)
        assert model_store.current_version(spark, store, r["class"])[0] == 1 + r.replaced
    # the same candidate is not better than itself
    rows = model_update.labels.one_vs_rest(model_update.split.split_halves(model_update.labels.labelled_rows(annotations, comments)))
    saved = model_store.load_current(spark, store, "positive")
    assert model_update.replace_if_better(spark, store, "positive", saved, rows)[2] is False


def test_the_first_batch_is_published_without_a_current_model(spark, workdir):
    annotations, comments = labelled(spark, wrong_first_batch=False)
    found = model_update.run_model_update(spark, annotations.where("batch = '1'"), comments, os.path.join(workdir, "store"), min_df=5).collect()
    assert all(r.current_rows == 0 and r.current_auc is None and r.candidate_auc > 0.95 and r.replaced for r in found)


def test_most_doubtful_comments_equal_a_full_sort(spark):
    rng = random.Random(2)
    bodies = [None, "[deleted]", "&gt; quoted", "so true /s"] + ["x" * n for n in range(1, 40)]
    rows = [(f"c{rng.randrange(150)}", t, rng.choice(bodies)) for t in range(400)]
    comments = spark.createDataFrame(rows + rows[:50], "id string, retrieved_on long, body string")
    annotations = spark.createDataFrame([(f"c{i}", "x", "1", "1") for i in range(0, 150, 9)], ANNOTATIONS)

    def scorer(df):
        size = F.coalesce(F.length(F.array_join("grams", "")), F.lit(0))
        return df.withColumn("p_pos", size / 100).withColumn("p_neg", size / 60)

    latest = {}
    for i, t, body in rows:
        latest[i] = max(latest.get(i, (-1, None)), (t, body), key=lambda v: v[0])
    first = {}
    for i, (_, body) in latest.items():
        if body is not None and not body.startswith("&gt") and "/s" not in body and not (int(i[1:]) % 9 == 0):
            first[body] = min(first.get(body, i), i)
    def doubt(body):
        n = len(body.strip("[]"))
        return min(abs(n / 100 - 0.2), abs(n / 60 - 0.25))
    expected = sorted((doubt(body), i, body) for body, i in first.items())[:12]
    found = label_batch.most_doubtful(comments, annotations, scorer, k=12).orderBy("rank").collect()
    assert [(r.rank, r.id, r.body) for r in found] == [(n, i, body) for n, (_, i, body) in enumerate(expected, 1)]
    assert label_batch.most_doubtful(comments, annotations, scorer, k=1000).count() == len(first)


def test_a_telling_score_gains_over_text_and_text_gains_nothing(spark):
    annotations, comments = labelled(spark, wrong_first_batch=False)
    vague = comments.withColumn("body", F.lit("word"))
    stories = spark.createDataFrame([("s", "t", 5), ("s", "t", 5), ("other", "t", 1)], "id string, title string, score long")
    found = {(r["class"], r.features): r for r in feature_trial.compare_feature_sets(annotations, vague, stories, min_df=5).collect()}
    assert len(found) == 8 and {r.rows for r in found.values()} == {800}
    for cls in ("positive", "negative"):
        assert found[cls, "text"].gain == 0 and found[cls, "text+story_score"].gain == 0
        assert found[cls, "text+comment_score"].gain > 0.4 and found[cls, "text+both"].gain > 0.4


def test_threshold_table_equals_a_count_per_threshold(spark):
    rng = random.Random(4)
    rows = [(rng.randrange(21) / 20, rng.random(), rng.randrange(2), 0) for _ in range(500)]
    df = spark.createDataFrame(rows, "a double, b double, ya int, yb int").repartition(4)
    found = metrics.threshold_table(df, {"one": ("ya", "a"), "two": ("yb", "b")}).collect()
    assert len(found) == 38
    for r in found:
        score, target = (0, 2) if r["class"] == "one" else (1, 3)
        flagged = [row for row in rows if row[score] > float(r.threshold)]
        hits, targets = sum(row[target] for row in flagged), sum(row[target] for row in rows)
        assert (r.flagged, r.hits) == (len(flagged), hits)
        assert r.precision == (hits / len(flagged) if flagged else None) and r.recall == (hits / targets if targets else None)
    assert metrics.threshold_table(df.limit(0), {"one": ("ya", "a")}).where("flagged = 0 AND precision IS NULL AND recall IS NULL").count() == 19


def test_rate_drivers_count_absent_terms(spark):
    rows = [("Ohio", 2, ["tax", "tax", "law"]), ("Ohio", 1, ["law"]), ("Utah", 3, ["vote"]), ("Utah", 1, [])]
    weights = {"tax": 0.5, "law": -0.25, "vote": 1.0, "never": 2.0}
    df = spark.createDataFrame(rows, "state string, times long, grams array<string>")
    table = spark.createDataFrame(list(weights.items()), "term string, w double")
    found = drivers.rate_drivers(df, table, {"positive": "w"}, k=3).collect()
    for state in ("Ohio", "Utah"):
        def share(term, kept):
            chosen = [(n, grams) for s, n, grams in rows if s in kept]
            return sum(n for n, grams in chosen if term in grams) / sum(n for n, _ in chosen)
        effects = {t: w * (share(t, (state,)) - share(t, ("Ohio", "Utah"))) for t, w in weights.items()}
        expected = sorted(effects, key=lambda t: (-round(abs(effects[t]), 9), t))[:3]
        got = sorted((r.rank, r.term, r.effect) for r in found if r.state == state)
        assert [(n, t) for n, t, _ in got] == list(enumerate(expected, 1))
        assert all(abs(e - effects[t]) < 1e-9 for _, t, e in got)
    assert drivers.rate_drivers(df.limit(0), table, {"positive": "w"}).count() == 0
