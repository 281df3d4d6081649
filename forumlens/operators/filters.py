"""Row filters applied before scoring and in the chart tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUOTE_PREFIX = "&gt"
SARCASM_MARKER = "/s"


def is_quote(body: Column, prefix: str = QUOTE_PREFIX) -> Column:
    """Body starts with the HTML-escaped quote marker."""
    return body.startswith(prefix)


def is_sarcasm(body: Column, marker: str = SARCASM_MARKER) -> Column:
    """Body contains the sarcasm marker anywhere, case-sensitively (so he/she matches too)."""
    return body.contains(marker)


def drop_quotes(df: DataFrame, col: str = "body", prefix: str = QUOTE_PREFIX) -> DataFrame:
    """Drop NULL bodies and bodies starting with ``prefix``."""
    c = F.col(col)
    return df.filter(c.isNotNull() & ~is_quote(c, prefix))


def drop_sarcasm(df: DataFrame, col: str = "body", marker: str = SARCASM_MARKER) -> DataFrame:
    """Drop NULL bodies and bodies containing ``marker``."""
    c = F.col(col)
    return df.filter(c.isNotNull() & ~is_sarcasm(c, marker))


def kept_comments(comments: DataFrame, col: str = "body", prefix: str = QUOTE_PREFIX, marker: str = SARCASM_MARKER) -> DataFrame:
    """Comments that survive both the quote and the sarcasm filter; columns unchanged."""
    return drop_sarcasm(drop_quotes(comments, col, prefix), col, marker)


def keep_known_state(df: DataFrame, col: str = "state") -> DataFrame:
    """Rows whose resolved state is not the empty string."""
    return df.filter(F.col(col) != "")


def exclude_dates(df: DataFrame, col: str = "date", dates: Iterable = ()) -> DataFrame:
    """Remove the listed days; NULL days are kept."""
    dates = list(dates)
    if not dates:
        return df
    c = F.col(col)
    return df.filter(c.isNull() | ~c.isin([F.lit(d).cast("date") for d in dates]))


def exclude_regions(df: DataFrame, col: str = "state", names: Iterable[str] = ("District of Columbia", "Puerto Rico")) -> DataFrame:
    """Leave the listed regions out of map data."""
    return df.filter(~F.col(col).isin(list(names)))
