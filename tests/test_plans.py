"""Physical plan shape: no Python evaluation, no cartesian product, pruned and pushed-down scans."""

import os

from pyspark.sql import functions as F

from forumlens.functions.text import with_grams
from forumlens.operators import facts, filters, states
from forumlens.sources import tables


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plan_is_native_and_pruned(spark, sf001):
    c = tables.read_table(spark, sf001, "comments")
    names = states.state_names(tables.map_states(spark, sf001))
    f = facts.comment_story_facts(c, tables.submissions(spark, sf001), names)
    plan = _plan(f)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "comments" in line][0]
    assert "PushedFilters: [IsNotNull(body)" in scan
    assert "ReadSchema: struct<id:string,link_id:string,body:string,author_flair_text:string,created_utc:bigint,score:big" in scan
    assert "parent_id" not in scan and "retrieved_on" not in scan


def test_grams_are_computed_once(spark, sf001):
    kept = filters.kept_comments(tables.read_table(spark, sf001, "comments")).select("body")
    g = with_grams(kept).selectExpr("explode_outer(grams) AS t")
    optimized = g._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.count("https?://") == 1


def test_weight_scoring_explode_join_and_aggregate_in_one_stage(spark, sf001):
    from forumlens.functions.text import with_grams as wg

    c = tables.read_table(spark, sf001, "comments")
    names = states.state_names(tables.map_states(spark, sf001))
    weights = spark.createDataFrame([("the", 0.5, 0.5)], "term string, w_pos double, w_neg double")
    versions = wg(facts.comment_side(filters.kept_comments(c).withColumn("copies", F.lit(1)), names))
    m = facts.weight_scores(versions, weights, (-1.0, -1.0), ["copies"])
    plan = _plan(m)
    assert "BroadcastHashJoin" in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_data_dir_is_only_an_argument(sf001):
    assert os.path.isdir(sf001)


def test_weight_scored_facts_uses_hash_aggregation_only(spark, sf001):
    c = tables.read_table(spark, sf001, "comments")
    names = states.state_names(tables.map_states(spark, sf001))
    weights = spark.createDataFrame([("the", 0.5, 0.5)], "term string, w_pos double, w_neg double")
    f = facts.weight_scored_facts(c, tables.submissions(spark, sf001), names, weights, (-1.0, -1.0))
    plan = _plan(f)
    assert "SortAggregate" not in plan and "BatchEvalPython" not in plan
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("https?://") == 1


def test_salted_story_join_equals_broadcast_join_on_real_tables(spark, sf001):
    c = tables.read_table(spark, sf001, "comments")
    names = states.state_names(tables.map_states(spark, sf001))
    rows = facts.comment_side(filters.kept_comments(c).select("id", "link_id", "author_flair_text", "created_utc", "score"), names)
    subs = tables.submissions(spark, sf001)
    hot = facts.hot_story_ids(c)
    assert hot, "the tables hold at least one story with 1% of the comments"
    salted = facts.join_stories(rows, subs, hot, broadcast=False)
    assert "__salt_l" in _plan(salted.select(*facts.FACT_COLUMNS))
    broadcast = facts.join_stories(rows, subs, hot, broadcast=True)
    key = facts.FACT_COLUMNS
    assert sorted(map(tuple, salted.select(*key).collect())) == sorted(map(tuple, broadcast.select(*key).collect()))
