"""Joins: hand labels to comments, comments to stories, regions to rates.

Story popularity is heavily skewed (one story can hold a large share of all
comments), so the comment-to-story join either broadcasts a story side of
checked size or salts the hot story ids over several tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count of a side that is broadcast instead of shuffled.
BROADCAST_ROWS = 200_000

# Largest row count of a term table that is broadcast.  Its rows are narrow (some 150 bytes in
# memory), while the other side has a row for every term of every text.
BROADCAST_TERMS = 2_000_000

# Share of rows from which a key counts as hot.
HOT_FRACTION = 0.01

# Number of tasks a hot key is spread over.
SALTS = 32

# Most frequent terms of a large vocabulary, whose columns are broadcast.
FREQUENT_TERMS = 10_000


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; each task sends only its count, which Parquet files state in their footers."""
    return df.count() <= max_rows


def hot_keys(df: DataFrame, key: str, fraction: float = HOT_FRACTION) -> list:
    """Keys that hold at least ``fraction`` of the rows of ``df``.

    Counted with a partial (map-side) aggregate; by pigeonhole there are at
    most ``1 / fraction`` such keys, so the result is bounded.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must lie in (0, 1]")
    counts = df.select(F.col(key).alias("k")).where(F.col("k").isNotNull()).groupBy("k").count()
    total = df.count()
    if total == 0:
        return []
    bound = math.floor(1 / fraction) + 1
    rows = counts.where(F.col("count") >= F.lit(fraction * total)).limit(bound).collect()
    return [r["k"] for r in rows]


def skew_aware_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    how: str = "inner",
    hot: Sequence | None = None,
    salt_cols: Sequence[str] = (),
    salts: int = SALTS,
    broadcast_rows: int = BROADCAST_ROWS,
    broadcast: bool | None = None,
) -> DataFrame:
    """Equi-join ``left.left_key = right.right_key`` that copes with hot keys on the left.

    * A right side of at most ``broadcast_rows`` rows is broadcast: no shuffle
      of the left side at all.
    * Otherwise the left rows of each hot key are spread over ``salts`` tasks
      by a hash of ``salt_cols`` (deterministic, so retried tasks see the same
      rows), and the right rows of those keys are replicated once per salt.
      Left rows without a key are spread too.  Other keys join as usual.
      AQE's skew handling remains as a backstop.

    The hot keys are looked up in ``left`` unless given, which is cheaper where they
    are known or ``left`` is dear to compute.

    ``broadcast`` passes an already made size decision (as a stream does for
    every micro-batch).  Column names of the two sides must not overlap.
    """
    if how not in ("inner", "left", "left_anti"):
        raise ValueError("skew_aware_join supports inner, left and left_anti joins")
    cond = F.col(left_key) == F.col(right_key)
    if broadcast is None:
        broadcast = fits_broadcast(right, broadcast_rows)
    if broadcast:
        return left.join(F.broadcast(right), cond, how)
    hot = hot_keys(left, left_key) if hot is None else list(hot)
    if not hot or not salt_cols:
        return left.join(right, cond, how)
    is_hot_l = F.coalesce(F.col(left_key).isin(hot), F.lit(True))
    is_hot_r = F.coalesce(F.col(right_key).isin(hot), F.lit(False))
    l2 = left.withColumn("__salt_l", F.when(is_hot_l, F.pmod(F.xxhash64(*salt_cols), F.lit(salts))).otherwise(F.lit(0)).cast("long"))
    r2 = right.withColumn(
        "__salt_r",
        F.explode(F.when(is_hot_r, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0))).cast("array<long>")),
    )
    joined = l2.join(r2, cond & (F.col("__salt_l") == F.col("__salt_r")), how)
    return joined.drop("__salt_l", "__salt_r")


def join_terms(exploded: DataFrame, table: DataFrame, columns: Sequence[str], broadcast: bool | None = None, frequent: int = FREQUENT_TERMS) -> DataFrame:
    """Add ``columns`` of a term table to rows with one ``__term`` each; NULL where the table lacks the term.

    A table of at most ``BROADCAST_TERMS`` rows is broadcast.  Of a larger one only the ``frequent`` terms with
    the greatest ``doc_count`` are: their rows, most of all, need no shuffle by term, which
    would bring all rows of one word to one task.  The rest meets its rows by a shuffle.
    """
    side = table.select(F.col("term").alias("__key"), F.struct(*columns).alias("__found"))
    if broadcast is None:
        broadcast = fits_broadcast(side, BROADCAST_TERMS)
    if broadcast:
        joined = exploded.join(F.broadcast(side), F.col("__term") == F.col("__key"), "left")
        return joined.select(*exploded.columns, *[F.col(f"__found.{c}").alias(c) for c in columns])
    top = table.orderBy(F.desc("doc_count"), "term").limit(frequent).select(F.col("term").alias("__top"), F.struct(*columns).alias("__known"))
    marked = exploded.join(F.broadcast(top), F.col("__term") == F.col("__top"), "left")
    # rows that are settled, or have no term, get keys that no term equals, since terms hold no blank
    elsewhere = F.concat(F.lit(" "), F.pmod(F.xxhash64(*[c for c in exploded.columns if c != "__term"]), F.lit(1 << 16)).cast("string"))
    open_term = F.when(F.col("__top").isNull() & F.col("__term").isNotNull(), F.col("__term")).otherwise(elsewhere)
    joined = marked.withColumn("__open", open_term).join(side, F.col("__open") == F.col("__key"), "left")
    return joined.select(*exploded.columns, *[F.coalesce(f"__known.{c}", f"__found.{c}").alias(c) for c in columns])


def join_labels(comments: DataFrame, labels: DataFrame, comment_key: str = "id", label_key: str = "comment_id") -> DataFrame:
    """Every label row paired with every comment row of the same id (inner; repeats multiply).

    The label side is broadcast when its size allows; a header row read as
    data names no comment and drops out.
    """
    right = F.broadcast(labels) if fits_broadcast(labels) else labels
    return comments.join(right, F.col(comment_key) == F.col(label_key), "inner")


def join_region_rates(regions: DataFrame, rates: DataFrame, key: str = "state") -> DataFrame:
    """Attach rates to each region; regions without rates get NULLs (left join)."""
    return regions.join(rates, key, "left")
