"""Histories, breaks, echoes, drift and corrected rates, on small rows made up for the tests."""

import datetime
import itertools
import os
import random

import pytest

from forumlens.operators import changes, discussions
from forumlens.plans import corrected_rates
from forumlens.sources import history

CLASSES = {"positive": "pos", "negative": "neg"}


def expected_versions(copies):
    """(id, first time, body, score, valid_to) of each version, by walking the sorted copies of each id."""
    found = []
    for key, group in itertools.groupby(sorted(set(copies), key=lambda c: c[:2]), key=lambda c: c[0]):
        own = []
        for _, time, *values in group:
            if not own or own[-1][2:] != tuple(values):
                own.append((key, time, *values))
        found += [(*v, after[1] if after else None) for v, after in itertools.zip_longest(own, own[1:])]
    return sorted(found, key=str)


def test_history_is_the_same_for_any_order_and_repetition_of_batches(spark, workdir):
    copies = [("a", 1, "x", 1), ("a", 3, "y", 1), ("a", 5, "x", 1), ("a", 6, "x", 1), ("a", 6, "x", 1), ("b", 2, None, None), ("b", 4, None, None), ("b", 9, "", None), ("c", 7, "z", 0)]
    batches = {"late": [copies[i] for i in (0, 2, 3, 5)], "split": [copies[i] for i in (1, 4, 6)], "last": copies[7:]}
    schema = "id string, retrieved_on long, body string, score int"
    for n, order in enumerate([["late", "split", "last", "late"], ["last", "split", "split", "late"]]):
        path = os.path.join(workdir, str(n))
        for name in order:
            history.add_batch(spark.createDataFrame(batches[name], schema), path)
        found = history.read_history(spark, path).select("id", "retrieved_on", "body", "score", "valid_to")
        assert sorted((tuple(r) for r in found.collect()), key=str) == expected_versions(copies)
    before = set(os.listdir(path))
    history.add_batch(spark.createDataFrame(copies + [(None, 1, "no id", 1), ("d", None, "no time", 1)], schema), path)
    assert set(os.listdir(path)) == before
    for time in range(10):
        seen = {c[0]: c[2:] for c in sorted(copies, key=lambda c: c[1]) if c[1] <= time}
        rows = history.as_of(found, time).collect()
        assert len(rows) == len(seen) and {r.id: (r.body, r.score) for r in rows} == seen


def test_a_break_names_the_title_that_moved_the_rate(spark):
    first = datetime.date(2020, 2, 20)
    quiet = [(first + datetime.timedelta(d), f"t{i % 4}", int(i % 5 == 0), 0) for d in range(20) for i in range(20)]
    loud = first + datetime.timedelta(20)
    day = [(loud, "a", 1, 0)] * 10 + [(loud, "b", 1, 0)] * 10 + [(loud, "c", 0, 0)] * 5
    alone = first + datetime.timedelta(60)
    facts = spark.createDataFrame(quiet + day + [(alone, "a", 1, 1)], "day date, title string, pos int, neg int")
    (row,) = changes.break_days(facts, CLASSES).collect()
    assert (row.date, row["class"], row.n, row.title, row.title_rows) == (loud, "positive", 25, "a", 10)
    assert (row.rate, row.base, row.rate_without) == pytest.approx((0.8, 0.2, 10 / 15))
    assert row.z == pytest.approx(0.6 / (0.16 / 25) ** 0.5)
    assert changes.break_days(facts.limit(0), CLASSES).count() == 0


def test_echo_compares_with_chance_within_each_story(spark):
    rng = random.Random(1)
    rows = [(f"c{i}", f"t1_c{rng.randrange(60)}" if i % 9 else "t3_s", rng.choice(["t3_s", "t3_r", None]), i % 2, 0) for i in range(300)]
    flagged = spark.createDataFrame(rows, "id string, parent_id string, link_id string, pos int, neg int")
    known = {f"t1_{r[0]}": r for r in rows}
    pairs = [(r[2], r[3], known[r[1]][3]) for r in rows if r[2] and r[1] in known and known[r[1]] != r]
    chance = 0.0
    for story in ("t3_s", "t3_r"):
        own = [p for p in pairs if p[0] == story]
        chance += sum(p[1] for p in own) * sum(p[2] for p in own) / len(own)
    found = {r["class"]: r for r in discussions.reply_echo(flagged, CLASSES).collect()}
    both = sum(p[1] * p[2] for p in pairs)
    assert tuple(found["positive"])[1:] == pytest.approx((len(pairs), both, chance, both / chance))
    assert tuple(found["negative"])[1:] == (len(pairs), 0, 0.0, None)
    assert [tuple(r)[1:] for r in discussions.reply_echo(flagged.limit(0), CLASSES).collect()] == [(0, 0, 0.0, None)] * 2


def test_drift_is_zero_for_equal_scores_and_grows_with_distance(spark):
    learned = [(1, 1.0, 0.05 + i / 10, 0.5) for i in range(10)]
    months = [("same", *row) for row in learned] + [("near", 10, 0.0, 0.55, 0.5), ("far", 1000, 1.0, 1.0, 0.5)]
    columns = "copies long, known double, p_pos double, p_neg double"
    found = changes.score_drift(spark.createDataFrame(months, f"month string, {columns}"), spark.createDataFrame(learned, columns), {"positive": "p_pos", "negative": "p_neg"})
    drift = {(r.month, r["class"]): r.drift for r in found.collect()}
    assert drift["same", "positive"] == drift["same", "negative"] == drift["near", "negative"] == 0
    assert 0 < drift["near", "positive"] < drift["far", "positive"]
    assert {r.month: (r.rows, r.unknown_share) for r in found.collect()} == {"same": (10, 0), "near": (10, 1), "far": (1000, 0)}


def test_corrected_rates_recover_the_share_behind_blurred_scores(spark):
    # comments of the class score 0.6 on average, others 0.2; the state "half" has as many of both
    labelled = spark.createDataFrame([(1, 0, 0.5, 0.1), (1, 0, 0.7, 0.1), (0, 0, 0.2, 0.1)], "positive int, negative int, p_pos double, p_neg double")
    rows = [("half", 0.6), ("half", 0.2), ("none", 0.1), ("all", 0.9), ("", 0.9)]
    facts = spark.createDataFrame([(s, p, 0.1, 1, 0) for s, p in rows], "state string, p_pos double, p_neg double, pos int, neg int")
    found = {(r.state, r["class"]): r for r in corrected_rates.corrected_rates(facts, labelled).collect()}
    assert len(found) == 6 and all(found[s, "negative"].true_share is None for s in ("half", "none", "all"))
    assert [found[s, "positive"].true_share for s in ("half", "none", "all")] == pytest.approx([0.5, 0.0, 1.0])
    assert (found["half", "positive"].flagged_share, found["half", "positive"].mean_p) == pytest.approx((1.0, 0.4))
