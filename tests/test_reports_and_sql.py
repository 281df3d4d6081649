import datetime as dt

from forumlens.functions.sql_registry import register_sql_functions
from forumlens.operators import aggregates, filters
from forumlens.sources.tables import register_views

from .test_text import CASES


def test_sql_functions_equal_column_forms_on_hand_traced_cases(spark):
    register_sql_functions(spark, ["Texas", "Ohio", "District of Columbia"])
    rows = [(i, t) for i, (t, _) in enumerate(CASES)] + [(len(CASES), None)]
    register_views(spark, hand_cases=spark.createDataFrame(rows, "i int, body string"))
    got = {r.i: r.g for r in spark.sql("SELECT i, sanitize(body) AS g FROM hand_cases").collect()}
    for i, (_, expected) in enumerate(CASES):
        assert got[i] == (expected.split(" ") if expected else [])
    assert got[len(CASES)] == []
    r = spark.sql(
        "SELECT isStates('Texas') a, isStates('texas') b, isStates(NULL) c, cutId('t3_abc') d, cutId('t3') e, "
        "isPos(0.2) f, isPos(0.21) g, isNeg(0.25) h, isNeg(0.26) k"
    ).first()
    assert (r.a, r.b, r.c, r.d, r.e) == ("Texas", "", "", "abc", "")
    assert (r.f, r.g, r.h, r.k) == (0, 1, 0, 1)


def test_exclude_dates_keeps_nulls_and_sorts(spark):
    rows = [(dt.date(2018, 1, 2), 0.1, 0.2), (None, 0.5, 0.5), (dt.date(2017, 12, 31), 0.3, 0.4), (dt.date(2018, 1, 1), 0.2, 0.2)]
    df = spark.createDataFrame(rows, "date date, Positive double, Negative double")
    out = aggregates.daily_series(df, exclude=["2018-01-01"]).collect()
    days = [r.date for r in out]
    assert None in days and dt.date(2018, 1, 1) not in days
    known = [d for d in days if d is not None]
    assert known == sorted(known)
    assert aggregates.daily_series(df).count() == 4


def test_exclude_regions(spark):
    df = spark.createDataFrame([("Texas",), ("Puerto Rico",), ("District of Columbia",)], "state string")
    assert [r.state for r in filters.exclude_regions(df).collect()] == ["Texas"]


def test_score_series_unpivots(spark):
    df = spark.createDataFrame([(5, 0.25, 0.5), (-2, 1.0, 0.0)], "comment_score long, Positive double, Negative double")
    got = sorted(tuple(r) for r in aggregates.score_series(df, "comment_score").collect())
    assert got == [(-2, "Negative", 0.0), (-2, "Positive", 1.0), (5, "Negative", 0.5), (5, "Positive", 0.25)]


def test_rates_by_state_and_day_and_author(spark):
    facts = spark.createDataFrame(
        [("Ohio", dt.date(2017, 1, 1), "a", 1, 0), ("Ohio", dt.date(2017, 1, 1), "b", 0, 1), ("", dt.date(2017, 1, 1), "a", 1, 1)],
        "state string, day date, author string, pos int, neg int",
    )
    r = aggregates.rates_by_state_and_day(facts).collect()
    assert [(x.state, x.n, x.Positive, x.Negative) for x in r] == [("Ohio", 2, 0.5, 0.5)]
    a = {x.author: (x.n, x.Positive) for x in aggregates.rates_by_author(facts).collect()}
    assert a == {"a": (2, 1.0), "b": (1, 0.0)}
