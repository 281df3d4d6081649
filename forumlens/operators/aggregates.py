"""Sentiment rate tables, top-k lists and chart-ready series.

Every rate table is ``(key, Positive, Negative)``: the mean of the 0/1 flags
over the fact rows of the group, with no minimum group size.  A hot key
(one story holding a large share of comments) costs nothing extra: the
partial aggregate folds it on the map side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.functions.scalar import net_sentiment, scale_range
from forumlens.operators.filters import exclude_dates, exclude_regions, keep_known_state
from forumlens.operators.joins import join_region_rates


def rates_by(facts: DataFrame, keys: Sequence[str] | str, with_count: bool = False) -> DataFrame:
    """Mean of ``pos`` and ``neg`` per group; NULL keys form their own group."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    aggs = [F.avg(F.col("pos").cast("double")).alias("Positive"), F.avg(F.col("neg").cast("double")).alias("Negative")]
    if with_count:
        aggs.insert(0, F.count(F.lit(1)).alias("n"))
    return facts.groupBy(*keys).agg(*aggs)


def rates_by_title(facts: DataFrame) -> DataFrame:
    """Rates per title text: stories sharing a title merge."""
    return rates_by(facts, "title")


def rates_by_day(facts: DataFrame) -> DataFrame:
    """Rates per day, key named ``date``; days without facts are absent."""
    return rates_by(facts.withColumnRenamed("day", "date"), "date")


def rates_by_state(facts: DataFrame) -> DataFrame:
    """Rates per recognised state (rows with state '' left out)."""
    return rates_by(keep_known_state(facts), "state")


def rates_by_comment_score(facts: DataFrame) -> DataFrame:
    """Rates per exact comment score."""
    return rates_by(facts, "comment_score")


def rates_by_story_score(facts: DataFrame) -> DataFrame:
    """Rates per exact story score, each story weighted by its fact rows; key ``submission_score``."""
    return rates_by(facts.withColumnRenamed("story_score", "submission_score"), "submission_score")


def rates_by_story_id(facts_with_story: DataFrame) -> DataFrame:
    """Rates per story id (stories sharing a title stay apart): ``story_id, title, n, Positive, Negative``."""
    r = facts_with_story.groupBy("story_id").agg(
        F.min("title").alias("title"),
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col("pos").cast("double")).alias("Positive"),
        F.avg(F.col("neg").cast("double")).alias("Negative"),
    )
    return r


def rates_by_author(facts_with_author: DataFrame) -> DataFrame:
    """Rates per author with fact-row counts: ``author, n, Positive, Negative`` ('[deleted]' is one group)."""
    return rates_by(facts_with_author, "author", with_count=True).select("author", "n", "Positive", "Negative")


def rates_by_state_and_day(facts: DataFrame) -> DataFrame:
    """Rates per (state, day) for regional time series: ``state, date, n, Positive, Negative``."""
    return rates_by(keep_known_state(facts).withColumnRenamed("day", "date"), ["state", "date"], with_count=True)


def rates_by_hour_of_week(facts_with_time: DataFrame) -> DataFrame:
    """Rates per UTC hour of the week, from 0 (Monday 00:00 to 00:59) to 167; needs ``created_utc``."""
    # the epoch began on a Thursday, 72 hours after Monday 00:00
    hour = F.pmod(F.floor(F.col("created_utc") / 3600) + 72, F.lit(168)).cast("int")
    return rates_by(facts_with_time.withColumn("hour_of_week", hour), "hour_of_week")


def top_k(rates: DataFrame, by: str, k: int = 10, tie: str = "title") -> DataFrame:
    """The ``k`` rows with the highest ``by``, ties broken by ``tie`` ascending (a TakeOrderedAndProject)."""
    return rates.orderBy(F.col(by).desc(), F.col(tie).asc()).limit(k)


def top_positive(title_rates: DataFrame, k: int = 10) -> DataFrame:
    return top_k(title_rates, "Positive", k)


def top_negative(title_rates: DataFrame, k: int = 10) -> DataFrame:
    return top_k(title_rates, "Negative", k)


def daily_series(day_rates: DataFrame, exclude: Sequence = ()) -> DataFrame:
    """Day rates along a true date axis, minus excluded days, ordered by date."""
    return exclude_dates(day_rates, "date", exclude).orderBy("date")


def state_map_table(regions: DataFrame, state_rates: DataFrame, exclude: Sequence[str] = ("District of Columbia", "Puerto Rico")) -> DataFrame:
    """Per map state: both rates, net = Positive - Negative and fixed-range scaled intensities.

    ``regions`` needs a ``state_name`` column; repeated shapes give one row.
    """
    names = exclude_regions(regions.select(F.col("state_name").alias("state")).distinct(), "state", exclude)
    j = join_region_rates(names, state_rates, "state")
    net = net_sentiment("Positive", "Negative")
    return j.select(
        "state",
        "Positive",
        "Negative",
        net.alias("net"),
        scale_range("Positive", 0.0, 1.0).alias("pos_scaled"),
        scale_range("Negative", 0.0, 1.0).alias("neg_scaled"),
        scale_range(net, -1.0, 1.0).alias("net_scaled"),
    )


def score_series(score_rates: DataFrame, key: str) -> DataFrame:
    """Scatter points ``(key, series, rate)``: one Positive and one Negative row per key value."""
    return score_rates.unpivot([key], ["Positive", "Negative"], "series", "rate")
