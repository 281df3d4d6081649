"""Sarcasm learned from marked comments, on small rows made up for the tests."""

import os
import random

import pytest

from forumlens.operators import metrics, model
from forumlens.plans import hidden_sarcasm

SCHEMA = "id string, retrieved_on long, body string"


def comments_with_a_telling_word():
    """600 comments, every fifth marked; half of the marked ones share a word that no other comment has."""
    rng = random.Random(3)
    rows = []
    for i in range(600):
        words = [rng.choice("tax law vote bill court state party".split()) for _ in range(8)]
        if i % 5 == 0:
            words += ["suuure", "/S"] if i % 10 == 0 else ["/s"]
        rows.append((f"c{i}", 2, " ".join(words)))
    return rows


def test_comments_are_rated_without_their_own_marker(spark, workdir):
    rows = comments_with_a_telling_word()
    rows += [("c1", 1, "older copy /s"), ("none", 1, None), ("quote", 1, "&gt; said /s"), ("empty", 1, ""), ("she", 1, "he/she suuure")]
    first_dir, second_dir = os.path.join(workdir, "first"), os.path.join(workdir, "second")
    df = hidden_sarcasm.sarcasm_probabilities(spark.createDataFrame(rows + rows[:20], SCHEMA), first_dir)
    found = {r.id: r for r in df.collect()}
    assert df.count() == len(found) == 602 and not {"none", "quote"} & set(found)
    assert {i for i, r in found.items() if r.marked} == {f"c{i}" for i in range(0, 600, 5)}
    assert all(0 <= r.p_sarcasm <= 1 for r in found.values())
    assert metrics.auc_value(df.selectExpr("int(marked) AS y", "p_sarcasm"), "y", "p_sarcasm") > 0.65
    assert found["she"].p_sarcasm > found["empty"].p_sarcasm

    # a marker on one more comment changes its mark, not its own rating
    changed = [(i, t, f"{body} /s" if i == "she" else body) for i, t, body in rows]
    again = {r.id: r for r in hidden_sarcasm.sarcasm_probabilities(spark.createDataFrame(changed, SCHEMA), second_dir).collect()}
    assert again["she"].marked and again["she"].p_sarcasm == pytest.approx(found["she"].p_sarcasm, abs=1e-9)

    saved = model.load_pipeline(first_dir, spark)
    new = hidden_sarcasm.with_unmarked_terms(spark.createDataFrame([("a", 1, "tax suuure"), ("b", 1, "tax law")], SCHEMA))
    rated = {r.id: r.p for r in model.class_probability(saved.stages[1], saved.stages[0].transform(new)).collect()}
    assert rated["a"] > rated["b"]


def test_one_marked_comment_and_its_copy_are_never_rated_by_themselves(spark, workdir):
    rows = [(f"c{i}", 1, f"word{i}") for i in range(20)] + [("m", 1, "so true /s"), ("copy", 1, "So  true")]
    found = {r.id: r for r in hidden_sarcasm.sarcasm_probabilities(spark.createDataFrame(rows, SCHEMA), os.path.join(workdir, "m")).collect()}
    assert len(found) == 22 and found["m"].p_sarcasm == found["copy"].p_sarcasm == 0


@pytest.mark.parametrize("bodies", [["no marker", "he/she"], ["all /s", "/S"], []])
def test_sarcasm_needs_examples_and_counterexamples(spark, workdir, bodies):
    df = spark.createDataFrame([(str(i), 1, body) for i, body in enumerate(bodies)], SCHEMA)
    with pytest.raises(ValueError, match="cannot be learned"):
        hidden_sarcasm.sarcasm_probabilities(df, os.path.join(workdir, "m"))
