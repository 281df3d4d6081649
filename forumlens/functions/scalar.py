"""Scalar column functions: ids, flair states, days, flags and chart scaling."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_id_prefix(link_id: Column | str, n: int = 3) -> Column:
    """Drop the first ``n`` characters whatever they are; shorter input gives '', NULL stays NULL."""
    return F.substring(_col(link_id), n + 1, 2_147_483_647)


def state_or_empty(flair: Column | str, allowed: Iterable[str]) -> Column:
    """The flair when it exactly equals an allowed state name, else '' (NULL included)."""
    names = sorted(set(allowed))
    f = _col(flair)
    return F.when(f.isin(names), f).otherwise(F.lit(""))


def epoch_to_day(epoch_seconds: Column | str, tz: str = "UTC") -> Column:
    """Calendar day of an epoch-seconds value in time zone ``tz`` (real calendar year).

    Integer day arithmetic on the (zone-shifted) epoch, so the result does not
    depend on the session time zone.
    """
    seconds = _col(epoch_seconds)
    if tz.upper() not in ("UTC", "Z", "GMT", "+00:00"):
        seconds = F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(seconds), tz))
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def day_text(day: Column | str) -> Column:
    """A date written year-month-day with month and day unpadded, as 2017-4-8."""
    d = _col(day)
    return F.concat_ws("-", F.year(d).cast("string"), F.month(d).cast("string"), F.dayofmonth(d).cast("string"))


def parse_day(text: Column | str) -> Column:
    """Parse 'y-M-d' day strings, padded or not (2017-4-8, 2017-04-08)."""
    return F.to_date(_col(text), "y-M-d")


def threshold_flag(p: Column | str, threshold: float) -> Column:
    """1 when ``p`` is strictly above ``threshold``, else 0 (NULL gives 0)."""
    return F.when(_col(p) > F.lit(threshold), F.lit(1)).otherwise(F.lit(0)).cast("int")


def net_sentiment(positive: Column | str, negative: Column | str) -> Column:
    """Positive rate minus negative rate."""
    return _col(positive) - _col(negative)


def scale_range(x: Column | str, lo: float, hi: float) -> Column:
    """(x - lo) / (hi - lo) with fixed bounds (not learned from the data)."""
    if hi == lo:
        raise ValueError("scale_range needs hi != lo")
    return (_col(x) - F.lit(float(lo))) / F.lit(float(hi - lo))


def sigmoid(margin: Column | str) -> Column:
    """Logistic function 1 / (1 + exp(-m))."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-_col(margin)))
