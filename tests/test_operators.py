import bz2
import os

import pytest
from pyspark.sql import functions as F

from forumlens import schemas
from forumlens.functions import scalar
from forumlens.operators import aggregates, facts, filters, joins, labels, split, states, vocabulary
from forumlens.sources import ingest, reports


def test_one_vs_rest_targets(spark):
    df = spark.createDataFrame([("1",), ("-1",), ("0",), ("abc",), (None,), (" 1",), ("-1 ",), ("+1",), ("1.0",)], "raw_label string")
    got = [(r.raw_label, r.positive, r.negative) for r in labels.one_vs_rest(df).collect()]
    assert got == [("1", 1, 0), ("-1", 0, 1), ("0", 0, 0), ("abc", 0, 0), (None, 0, 0), (" 1", 1, 0), ("-1 ", 0, 1), ("+1", 0, 0), ("1.0", 0, 0)]


def test_clean_label(spark):
    df = spark.createDataFrame([("1",), (" -1",), ("0 ",), ("2",), ("label",), ("",), (None,)], "l string")
    assert [r[0] for r in df.select(labels.clean_label("l")).collect()] == [1, -1, 0, None, None, None, None]


def test_quote_and_sarcasm_filters(spark):
    rows = [("&gt; q",), (None,), (" &gt; q",), ("> q",), ("sure /s",), ("he/she",), ("sure /S",), ("/r/science",), ("&gt",)]
    df = spark.createDataFrame(rows, "body string")
    assert [r.body for r in filters.kept_comments(df).collect()] == [" &gt; q", "> q", "sure /S"]


def test_strip_id_prefix(spark):
    df = spark.createDataFrame([("t3_abc",), ("t3",), (None,), ("xyzq",)], "l string")
    assert [r[0] for r in df.select(scalar.strip_id_prefix("l")).collect()] == ["abc", "", None, "q"]


def test_state_resolution_is_exact(spark):
    names = spark.createDataFrame([("Texas",), ("Ohio",), ("Puerto Rico",), ("Texas",)], "state_name string")
    allowed = states.state_names(names)
    df = spark.createDataFrame([("Texas",), ("texas",), ("Texas ",), ("Puerto Rico",), (None,), ("",), ("Ohio",)], "author_flair_text string")
    got = [r.state for r in states.with_state(df, allowed).collect()]
    assert got == ["Texas", "", "", "", "", "", "Ohio"]


def test_epoch_to_day_real_calendar_year(spark):
    df = spark.createDataFrame([(1514721600,), (1514764799,), (1514764800,), (0,)], "t long")
    got = [str(r[0]) for r in df.select(scalar.epoch_to_day("t")).collect()]
    assert got == ["2017-12-31", "2017-12-31", "2018-01-01", "1970-01-01"]
    ny = [str(r[0]) for r in df.select(scalar.epoch_to_day("t", "America/New_York")).collect()]
    assert ny[2] == "2017-12-31"


def test_day_text_round_trip(spark):
    df = spark.createDataFrame([("2017-4-8",), ("2017-04-08",), ("2018-12-31",)], "s string")
    r = df.select(scalar.parse_day("s").alias("d")).select("d", scalar.day_text("d").alias("t")).collect()
    assert [str(x.d) for x in r] == ["2017-04-08", "2017-04-08", "2018-12-31"]
    assert [x.t for x in r] == ["2017-4-8", "2017-4-8", "2018-12-31"]


def test_threshold_flags_strict(spark):
    df = spark.createDataFrame([(0.2,), (0.21,), (0.25,), (0.26,)], "p_pos double").withColumn("p_neg", F.col("p_pos"))
    r = facts.flag(df).collect()
    assert [x.pos for x in r] == [0, 1, 1, 1]
    assert [x.neg for x in r] == [0, 0, 0, 1]


def test_net_and_scaling(spark):
    df = spark.createDataFrame([(0.25, 0.75)], "Positive double, Negative double")
    r = df.select(scalar.net_sentiment("Positive", "Negative").alias("n")).select("n", scalar.scale_range("n", -1, 1).alias("s")).first()
    assert r.n == -0.5 and r.s == 0.25


def test_min_df_counts_rows_once(spark):
    rows = [(["a", "b"],)] * 10 + [(["c"],)] * 9 + [(["d"] * 20,)]
    vocab = vocabulary.fit_vocabulary(spark.createDataFrame(rows, "grams array<string>"), 10)
    assert {(r.term, r.doc_count) for r in vocab.collect()} == {("a", 10), ("b", 10)}


def test_term_statistics_one_pass(spark):
    rows = [(["x", "y", "x"],), (["x"],), ([],), (None,)]
    got = {r.term: (r.doc_count, r.occurrences) for r in vocabulary.term_statistics(spark.createDataFrame(rows, "grams array<string>")).collect()}
    assert got == {"x": (2, 3), "y": (1, 1)}


def test_titles_merge_and_top_k_ties(spark):
    facts_df = spark.createDataFrame([("T", 1, 1), ("T", 0, 1)], "title string, pos int, neg int")
    r = aggregates.rates_by_title(facts_df).first()
    assert (r.title, r.Positive, r.Negative) == ("T", 0.5, 1.0)
    tied = spark.createDataFrame([(f"t{i:02d}", 1.0, 0.0) for i in range(12, 0, -1)], "title string, Positive double, Negative double")
    assert [x.title for x in aggregates.top_positive(tied).collect()] == [f"t{i:02d}" for i in range(1, 11)]


def test_state_map_table_left_join(spark):
    regions = spark.createDataFrame([("Texas",), ("Texas",), ("Ohio",), ("District of Columbia",), ("Puerto Rico",)], "state_name string")
    rates = spark.createDataFrame([("Texas", 0.25, 0.75)], "state string, Positive double, Negative double")
    got = {r.state: r for r in aggregates.state_map_table(regions, rates).collect()}
    assert set(got) == {"Texas", "Ohio"}
    assert got["Texas"].net == -0.5 and got["Texas"].net_scaled == 0.25 and got["Texas"].pos_scaled == 0.25
    assert got["Ohio"].Positive is None and got["Ohio"].net_scaled is None


def test_split_is_disjoint_repeatable_and_partition_independent(spark):
    df = spark.createDataFrame([(f"id{i}",) for i in range(2000)] * 2, "id string")
    a = {(r.id, r.half) for r in split.split_halves(df).collect()}
    b = {(r.id, r.half) for r in split.split_halves(df.repartition(7)).collect()}
    assert a == b
    per_id = {}
    for i, h in a:
        per_id.setdefault(i, set()).add(h)
    assert all(len(v) == 1 for v in per_id.values()) and len(per_id) == 2000
    share = sum(1 for v in per_id.values() if "train" in v) / 2000
    assert abs(share - 0.5) < 3 * (0.25 / 2000) ** 0.5
    folds = split.assign_folds(df).select("id", "fold").distinct().collect()
    assert {r.fold for r in folds} == set(range(5)) and len(folds) == 2000


def test_skew_join_salting_equals_plain_join(spark):
    left = spark.createDataFrame([(f"c{i}", "hot" if i % 3 else f"s{i % 5}") for i in range(300)] + [("cn", None)], "id string, story_id string")
    right = spark.createDataFrame([("hot", "H", 1), ("hot", "H", 2), ("s0", "A", 3), ("s3", "B", 4)], "__story_id string, title string, story_score long")
    salted = joins.skew_aware_join(left, right, "story_id", "__story_id", hot=["hot"], salt_cols=["id"], salts=4, broadcast_rows=0)
    plain = left.join(right, F.col("story_id") == F.col("__story_id"))
    cols = ["id", "story_id", "title", "story_score"]
    assert sorted(salted.select(cols).collect()) == sorted(plain.select(cols).collect())
    assert salted.count() == 200 * 2 + 20 + 20


def test_hot_keys_bounded(spark):
    df = spark.createDataFrame([("h",)] * 50 + [(f"k{i}",) for i in range(50)] + [(None,)] * 30, "k string")
    assert joins.hot_keys(df, "k", 0.2) == ["h"]


def test_report_csv_round_trip(spark, workdir):
    titles = ['a, b', 'say "hi"', "line\nbreak", " edge ", "Tillerson’s café", "", "x"]
    df = spark.createDataFrame([(t, i / 7, 1.0 / (i + 3)) for i, t in enumerate(titles)], "title string, Positive double, Negative double")
    path = os.path.join(workdir, "rates")
    reports.write_report_csv(df, path)
    back = reports.read_report_csv(spark, path, "title STRING, Positive DOUBLE, Negative DOUBLE")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    with pytest.raises(Exception):
        reports.write_report_csv(df, path)


def test_scan_json_bz2_with_schema(spark, workdir):
    # made-up crawl records for the test
    lines = [
        '{"id": "c1", "link_id": "t3_s1", "body": "hi there", "created_utc": 1500000000, "retrieved_on": 1500000100, "score": 3}',
        '{"id": "c2", "link_id": null, "body": null, "created_utc": 1500000001, "retrieved_on": 1500000200, "score": -1}',
    ]
    path = os.path.join(workdir, "comments.json.bz2")
    with open(path, "wb") as f:
        f.write(bz2.compress(("\n".join(lines) + "\n").encode()))
    df = ingest.scan_json(spark, path, schemas.COMMENTS)
    assert all(r.raw_line is None for r in df.collect())
    df = df.drop(ingest.RAW_LINE)
    assert df.schema == schemas.COMMENTS
    rows = {r.id: r for r in df.collect()}
    assert rows["c1"].score == 3 and rows["c2"].link_id is None and rows["c1"].edited is None


def test_label_csv_by_position_and_quarantine(spark, workdir):
    path = os.path.join(workdir, "labels.csv")
    # made-up label rows, with the header line present as data
    with open(path, "w") as f:
        f.write("comment_id,annotator,batch,label\nc1,a,b1,1\nc1,b,b1,-1 \nc2,a,b2,pos\nc3,a,b2,\n")
    raw = ingest.scan_label_csv(spark, path)
    out = ingest.run_annotation_ingest(raw, os.path.join(workdir, "t"), os.path.join(workdir, "q"))
    with pytest.raises(Exception):
        ingest.run_annotation_ingest(raw, os.path.join(workdir, "t"), os.path.join(workdir, "q"))
    out = ingest.run_annotation_ingest(raw, os.path.join(workdir, "t"), os.path.join(workdir, "q"), mode="overwrite")
    assert sorted((r.comment_id, r.label) for r in out.collect()) == [("c1", -1), ("c1", 1)]
    q = spark.read.parquet(os.path.join(workdir, "q"))
    assert sorted(r._c0 for r in q.collect()) == ["c2", "c3", "comment_id"]


def test_weight_scores_use_distinct_terms_and_copies(spark):
    weights = spark.createDataFrame([("a", 0.5, -0.25), ("b", 0.25, 0.0)], "term string, w_pos double, w_neg double")
    c = spark.createDataFrame(
        [("c1", 1, "t3_s", "a a b", "Ohio", 0, 1), ("c1", 1, "t3_s", "a a b", "Ohio", 0, 1), ("c2", 1, "t3_s", "zzz", None, 86400, 2)],
        "id string, retrieved_on long, link_id string, body string, author_flair_text string, created_utc long, score long",
    )
    subs = spark.createDataFrame([("s", "T", 10)], "id string, title string, score long")
    names = spark.createDataFrame([("Ohio",)], "state_name string")
    rows = facts.weight_scored_facts(c, subs, names, weights, (-1.0, -1.0)).orderBy("id").collect()
    import math

    assert [r.id for r in rows] == ["c1", "c1", "c2"]
    assert abs(rows[0].p_pos - 1 / (1 + math.exp(-(-1.0 + 0.75)))) < 1e-15
    assert abs(rows[0].p_neg - 1 / (1 + math.exp(-(-1.25)))) < 1e-15
    assert abs(rows[2].p_pos - 1 / (1 + math.exp(1.0))) < 1e-15
    assert rows[0].state == "Ohio" and rows[2].state == "" and str(rows[2].day) == "1970-01-02"


def test_prepared_scorer_equals_plain_scoring(spark, sf0001):
    from forumlens.sources import tables

    c = tables.read_table(spark, sf0001, "comments")
    subs = tables.submissions(spark, sf0001)
    names = states.state_names(tables.map_states(spark, sf0001))
    weights = spark.createDataFrame([("the", 0.5, -0.25), ("a", 0.125, 0.25)], "term string, w_pos double, w_neg double")
    plain = facts.weight_scored_facts(c, subs, names, weights, (-1.0, -1.0))
    prepared = facts.prepared_weight_scorer(subs, names, weights, (-1.0, -1.0))(c)
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, prepared.collect()))
