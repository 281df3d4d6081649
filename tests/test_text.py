import random
import time

import pytest
from pyspark.sql import functions as F

from forumlens.functions import text

# Hand-traced inputs and their expected n-gram lists (space separated).
CASES = [
    ("Votes: 12\tseats, 3\nopen?", "votes 12 seats 3 open 12_seats 3_open"),
    ("a . b", "a b a_b"),
    ("a, b", "a b"),
    ("a ,b", "a b a_b"),
    ('he said "no." then left', "he said no then left he_said said_no then_left he_said_no"),
    ("see https://x.com/a. now", "see now see_now"),
    ("[my link](http://x.com/a) ok", "my link ok my_link link_ok my_link_ok"),
    ("example.com example.com/a www2.x.org", "example.com"),
    ("awww. ok", "awww ok"),
    ("up 50%, $5 %", "up 50% 5 % up_50% 5_%"),
    ("Don't dont U.S. well-known", "don't dont u.s well-known don't_dont dont_u.s don't_dont_u.s"),
    ("a &amp; b", "a amp b a_amp"),
    ("a_b a b", "a_b a b a_b_a a_b a_b_a_b"),
    ("“Hi” É", "“hi” é “hi”_é"),
    ("end.\r\nnext", "end.\r next end.\r_next"),
    ("go go go", "go go go go_go go_go go_go_go"),
    ("[deleted]", "deleted"),
    ("see:http://x.com now", "see now"),
    ("?! ... --", ""),
    ("", ""),
]


@pytest.fixture(scope="module")
def grams(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CASES)] + [(len(CASES), None)], "i int, body string")
    out = text.with_grams(df).select("i", "grams").collect()
    return {r["i"]: r["grams"] for r in out}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_hand_traced_cases(grams, i):
    expected = CASES[i][1].split(" ") if CASES[i][1] else []
    assert grams[i] == expected


def test_null_body_gives_empty(grams):
    assert grams[len(CASES)] == []


def test_stages(spark):
    df = spark.createDataFrame([("Hi  there\tyou,\nsee www.x.org/a ok.",), (None,), ("   ",)], "body string")
    r = df.select(
        text.split_words("body").alias("w"),
        text.strip_urls("body").alias("u"),
        text.trim_punctuation("body").alias("t"),
        text.split_clauses("body").alias("c"),
    ).collect()
    assert r[0]["w"] == ["hi", "there", "you,", "see", "www.x.org/a", "ok."]
    assert r[0]["u"] == "hi  there\tyou,\nsee  ok."
    assert r[0]["t"] == ["hi", "there", "you", "see", "ok"]
    assert r[0]["c"] == [["hi", "there", "you"], ["see", "ok"]]
    assert r[1]["w"] == [] and r[1]["u"] is None and r[1]["t"] == [] and r[1]["c"] == []
    assert r[2]["w"] == [] and r[2]["c"] == []


def test_tokenizer_appears_once_in_plan(spark):
    df = spark.createDataFrame([("a b. c",)], "body string")
    g = text.with_grams(df).select(F.explode_outer("grams").alias("t"))
    plan = g._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("https?://") == 1


def test_long_runs_of_punctuation_take_one_pass(spark):
    runs = ["word" + "." * 20_000 + "word", "-" * 20_000 + "a", "a." * 10_000, "a." * 10_000 + "/", "x" + ".-" * 10_000]
    started = time.monotonic()
    found = [r[0] for r in spark.createDataFrame([(r,) for r in runs], "t string").coalesce(1).select(text.trim_punctuation("t")).collect()]
    assert time.monotonic() - started < 20
    assert found == [[runs[0]], ["a"], [("a." * 10_000)[:-1]], [("a." * 10_000)[:-1]], ["x"]]


def test_only_texts_that_can_hold_a_url_are_searched_for_one(spark):
    texts = ["plain words.", "WWW.x.org a", "WwW12.x b", "a HTTPS://x c", "x.com/ d", "x.com e", None]
    found = spark.createDataFrame([(t,) for t in texts], "body string").coalesce(1).select(text.strip_urls("body").alias("u"))
    assert [r["u"] for r in found.collect()] == ["plain words.", " a", " b", "a  c", " d", "x.com e", None]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("CASE WHEN") < plan.index("https?://")


def _clauses_by_token(body):
    clauses = [[]]
    for token in body.lower().replace("\n", " ").replace("\t", " ").split(" "):
        core = token.strip(text.PUNCTUATION)
        if core:
            clauses[-1].append(core)
            if set(token[len(token.rstrip(text.PUNCTUATION)) :]) & set(text.CLAUSE_END):
                clauses.append([])
    return [c for c in clauses if c]


def test_clauses_equal_those_found_token_by_token(spark):
    # made-up strings of letters, blanks and punctuation; without a slash or "www" they hold no URL
    rng = random.Random(7)
    bodies = ["".join(rng.choices("abÉ%.,!-_()[]'\"  \n\t\r", k=rng.randrange(40))) for _ in range(3000)]
    found = spark.createDataFrame(list(enumerate(bodies)), "i int, body string").select("i", text.split_clauses("body").alias("c")).collect()
    assert {r["i"]: r["c"] for r in found} == {i: _clauses_by_token(b) for i, b in enumerate(bodies)}
