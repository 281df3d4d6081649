"""Reply chains, deletions and raw files, on small rows made up for the tests."""

import bz2
import os

import pytest

from forumlens import schemas
from forumlens.operators import joins, threads
from forumlens.plans import purge_job
from forumlens.sources import raw_files, tables


def comments(spark, rows):
    """Comment rows from (id, parent_id, retrieved_on, body)."""
    values = [{"id": i, "parent_id": p, "retrieved_on": t, "body": b} for i, p, t, b in rows]
    return spark.createDataFrame([tuple(v.get(c) for c in schemas.COMMENTS.fieldNames()) for v in values], schemas.COMMENTS)


def walked(rows):
    """Top comment and depth of each id, by following one parent after the other."""
    latest = {}
    for i, p, t, _ in rows:
        if i not in latest or t > latest[i][1]:
            latest[i] = (p, t)
    found = {}
    for i in latest:
        at, depth = i, 0
        while at in latest and (latest[at][0] or "").startswith("t1_") and depth <= len(latest):
            at, depth = latest[at][0][3:], depth + 1
        found[i] = (at, depth) if at in latest and (latest[at][0] or "").startswith("t3_") else (None, None)
    return found


@pytest.mark.parametrize("broadcast", [True, False])
def test_threads_of_any_length_with_loops_and_missing_parents(spark, broadcast):
    chain = [("c0", "t3_s", 1, "")] + [(f"c{i}", f"t1_c{i - 1}", 1, "") for i in range(1, 70)]
    popular = [(f"p{i}", "t1_c0", 1, "") for i in range(200)]
    loop = [("l0", "t1_l2", 1, ""), ("l1", "t1_l0", 1, ""), ("l2", "t1_l1", 1, ""), ("into", "t1_l1", 1, ""), ("self", "t1_self", 1, "")]
    odd = [("lost", "t1_absent", 1, ""), ("after", "t1_lost", 1, ""), ("none", None, 1, ""), ("form", "x", 1, ""), ("below", "t1_form", 1, ""), ("C0", "t1_C1", 1, "")]
    moved = [("m", "t1_absent", 1, ""), ("m", "t1_c5", 2, ""), ("m", "t1_c5", 2, "")]
    rows = chain + popular + loop + odd + moved
    found = threads.comment_threads(comments(spark, rows), broadcast).collect()
    assert len(found) == len({r.id for r in found})
    assert {r.id: (r.top_id, r.depth) for r in found} == walked(rows)
    assert threads.comment_threads(comments(spark, []), broadcast).count() == 0


def test_purge_follows_the_latest_copy_and_is_repeatable(spark, workdir):
    rows = [
        ("a", "t3_s", 1, "full text"), ("a", "t3_s", 2, "[deleted]"), ("b", "t3_s", 1, "[deleted]"), ("b", "t3_s", 2, "restored"),
        ("c", "t3_s", 1, "[removed]"), ("c", "t3_s", 1, "[removed]"), ("d", "t3_s", 1, "[deleted] "), ("e", "t3_s", 1, None), ("e", "t3_s", 1, None),
    ]
    data, once, twice = (os.path.join(workdir, d) for d in ("data", "once", "twice"))
    comments(spark, rows).write.parquet(tables.table_path(data, "comments"))
    marks = [("a", "x", "1", "1"), ("b", "x", "1", "0"), ("c", "x", "1", "-1"), ("unknown", "x", "1", "1"), (None, "x", "1", "1")]
    spark.createDataFrame(marks, schemas.ANNOTATIONS).write.parquet(tables.table_path(data, "annotations"))
    for source, out in ((data, once), (once, twice)):
        purge_job.run_purge_job(spark, source, out)
        left = tables.read_table(spark, out, "comments")
        assert left.schema == schemas.COMMENTS
        assert sorted((r.id, r.retrieved_on) for r in left.collect()) == [("b", 1), ("b", 2), ("d", 1), ("e", 1), ("e", 1)]
        assert {r.comment_id for r in tables.annotations(spark, out).collect()} == {"b", "unknown", None}


def test_raw_files_come_back_unchanged_and_broken_lines_in_full(spark, workdir):
    lines = [
        '{"id": "a", "body": "two\\nlines \\"quoted\\" \\u00e9 ", "created_utc": 5, "edited": 7}',
        '{"id": "b", "body": "", "created_utc": 6}',
        '{"id": "cut", "body": "half a li',
        "no json at all",
        '{"id": "a", "body": null, "created_utc": 5}',
    ]
    with bz2.open(os.path.join(workdir, "c.json.bz2"), "wt", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    with bz2.open(os.path.join(workdir, "s.json.bz2"), "wt", encoding="utf-8"):
        pass
    with open(os.path.join(workdir, "l.csv"), "w", encoding="utf-8", newline="") as f:
        f.write('comment_id,annotator,batch,label\na,x,1, 1\nb,x,1,\nb,x,1,"say ""no"",\r\nthen"\n')
    out = os.path.join(workdir, "tables")
    args = [os.path.join(workdir, n) for n in ("c.json.bz2", "s.json.bz2", "l.csv")]
    found = [tuple(r) for r in raw_files.load_raw_files(spark, *args, out, line_separator="\n").collect()]
    expected = [
        ("comments", "a", 'two\nlines "quoted" é ', 5, None), ("comments", "b", "", 6, None), ("comments", "a", None, 5, None),
        ("comments", None, None, None, lines[2]), ("comments", None, None, None, lines[3]),
        ("annotations", "comment_id", "label", None, None), ("annotations", "a", " 1", None, None),
        ("annotations", "b", None, None, None), ("annotations", "b", 'say "no",\r\nthen', None, None),
    ]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert spark.sql("SELECT count(*) FROM comments JOIN annotations ON id = comment_id").first()[0] == 4


def test_a_dominant_term_is_joined_alike_with_and_without_broadcast(spark):
    rows = [(i, t) for i in range(300) for t in ("the", f"w{i % 7}", "unknown", None)]
    exploded = spark.createDataFrame(rows, "id int, __term string")
    table = spark.createDataFrame([("the", 300, 0.5)] + [(f"w{i}", 40 - i, i / 8) for i in range(7)], "term string, doc_count long, w double")
    found = [sorted(joins.join_terms(exploded, table, ["w"], broadcast, frequent=2).collect(), key=str) for broadcast in (True, False)]
    assert found[0] == found[1] and len(found[0]) == len(rows)
    assert {r.w for r in found[0] if r["__term"] == "the"} == {0.5}


def test_terms_of_texts_stay_in_place_for_a_vocabulary_of_half_a_million(spark):
    table = spark.range(500_000).selectExpr("concat('w', id) AS term", "id AS doc_count", "double(id % 2) AS w")
    exploded = spark.createDataFrame([(1, "w7"), (1, "w499998"), (2, "unknown"), (3, None)], "id int, __term string")
    joined = joins.join_terms(exploded, table, ["w"])
    assert "Exchange hashpartitioning" not in joined._jdf.queryExecution().executedPlan().toString()
    assert sorted((tuple(r) for r in joined.collect()), key=str) == [(1, "w499998", 0.0), (1, "w7", 1.0), (2, "unknown", None), (3, None, None)]


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_hot_keys_are_found_by_the_join_itself(spark, how):
    left = spark.createDataFrame([(i, "hot" if i % 3 else None if i % 2 else f"k{i}") for i in range(300)], "id int, k string")
    right = spark.createDataFrame([("hot",), ("k6",), (None,)], "other string")
    found = joins.skew_aware_join(left, right, "k", "other", how, salt_cols=["id"], salts=4, broadcast=False).select("id", "k")
    assert sorted(found.collect()) == sorted(left.join(right, left["k"] == right["other"], how).select("id", "k").collect())
