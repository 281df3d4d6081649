import random

from forumlens.operators.metrics import auc_table


def brute_auc(rows):
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_auc_matches_pairwise_count_with_ties(spark):
    rnd = random.Random(7)
    rows = [(float(rnd.randint(0, 40)) / 8.0, rnd.randint(0, 1)) for _ in range(700)]
    rows += [(None, 1), (None, 0)]
    df = spark.createDataFrame(rows, "s double, y int").repartition(5)
    r = auc_table(df, "y", "s", buckets=7).first()
    expected = brute_auc([(s, y) for s, y in rows if s is not None])
    assert r["n_rows"] == 700
    assert r["n_positive"] == sum(y for s, y in rows if s is not None)
    assert abs(r["auc"] - expected) < 1e-12


def test_auc_continuous_scores(spark):
    rnd = random.Random(3)
    rows = [(rnd.random() + 0.3 * y, y) for y in [rnd.randint(0, 1) for _ in range(400)]]
    df = spark.createDataFrame(rows, "s double, y int")
    assert abs(auc_table(df, "y", "s").first()["auc"] - brute_auc(rows)) < 1e-12


def test_auc_single_class_is_null(spark):
    df = spark.createDataFrame([(0.1, 1), (0.4, 1)], "s double, y int")
    r = auc_table(df, "y", "s").first()
    assert r["auc"] is None and r["n_rows"] == 2 and r["n_positive"] == 2


def test_auc_empty_input(spark):
    df = spark.createDataFrame([], "s double, y int")
    r = auc_table(df, "y", "s").first()
    assert r["auc"] is None and r["n_rows"] == 0
