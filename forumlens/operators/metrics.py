"""Measures of scores against 0/1 targets: exact area under the ROC curve, and what each flag threshold catches."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Buckets of equal width from score 0 to 1; also the bound on the rows that carry the running totals between them.
BUCKETS = 1 << 16


def auc_table(df: DataFrame, label_col: str, score_col: str, buckets: int = BUCKETS) -> DataFrame:
    """One row: ``n_rows, n_positive, auc`` (auc NULL when either class is empty).

    ``label_col`` is a 0/1 target; rows with a NULL score are ignored.

    AUC = P(score of a target-1 row > score of a target-0 row), ties counting one
    half.  Per distinct score s with ``pos(s)`` and ``neg(s)`` rows the numerator
    is ``sum_s pos(s) * (neg_below(s) + neg(s) / 2)``, a multiple of 1/2 and so
    exact in double arithmetic; the single final division rounds once.
    ``neg_below`` is a running total over the score order: within narrow buckets of
    scores by a window each, between buckets over their totals, so no task sees all
    rows.  Scores outside 0 to 1 are ranked just as right, only spread less evenly.
    """
    s = df.where(F.col(score_col).isNotNull()).select(F.col(score_col).cast("double").alias("s"), F.col(label_col).cast("long").alias("y"))
    counts = s.groupBy("s").agg(
        F.sum(F.when(F.col("y") == 1, 1).otherwise(0)).cast("long").alias("npos"),
        F.sum(F.when(F.col("y") == 1, 0).otherwise(1)).cast("long").alias("nneg"),
    )
    within = Window.partitionBy("b").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("nneg").over(within), F.lit(0)).cast("double")
    ranked = counts.withColumn("b", F.floor(F.col("s") * buckets)).withColumn("won", F.col("npos").cast("double") * (below + F.col("nneg") / 2.0))
    per_bucket = ranked.groupBy("b").agg(F.sum("npos").alias("npos"), F.sum("nneg").alias("nneg"), F.sum("won").alias("won"))
    lower = F.coalesce(F.sum("nneg").over(Window.orderBy("b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).cast("double")
    totals = per_bucket.withColumn("won", F.col("won") + F.col("npos") * lower).agg(
        F.sum(F.col("npos") + F.col("nneg")).alias("n_rows"),
        F.sum("npos").alias("n_positive"),
        F.sum("nneg").alias("n_negative"),
        F.sum("won").alias("num"),
    )
    n_rows = F.coalesce(F.col("n_rows"), F.lit(0)).cast("long")
    n_pos = F.coalesce(F.col("n_positive"), F.lit(0)).cast("long")
    n_neg = F.coalesce(F.col("n_negative"), F.lit(0)).cast("long")
    auc = F.when((n_pos > 0) & (n_neg > 0), F.col("num") / (n_pos.cast("double") * n_neg.cast("double")))
    return totals.select(n_rows.alias("n_rows"), n_pos.alias("n_positive"), auc.alias("auc"))


def auc_value(df: DataFrame, label_col: str, score_col: str) -> float | None:
    """The AUC as a Python float (a metric for model selection), or None."""
    return auc_table(df, label_col, score_col).first()["auc"]


def threshold_table(df: DataFrame, classes: dict[str, tuple[str, str]], percents: Sequence[int] = range(5, 100, 5)) -> DataFrame:
    """What flagging above each threshold would catch: ``class, threshold, flagged, hits, precision, recall``.

    ``classes`` names each class's 0/1 target and score column; ``percents`` are the
    thresholds in ascending hundredths.  A row is flagged when its score lies strictly above.
    ``precision`` is NULL when nothing is flagged, ``recall`` when no target is 1.

    All rows are counted once, into a histogram between the thresholds, whose running
    totals from the top answer every threshold.
    """
    thresholds = F.array(*[F.lit(p / 100) for p in percents])
    scored = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("class"), F.col(y).alias("y"), F.col(s).alias("s")) for c, (y, s) in classes.items()])))
    below = F.size(F.filter(thresholds, lambda t: t < F.col("s")))
    histogram = scored.where("s IS NOT NULL").groupBy("class", below.alias("below")).agg(F.count("*").alias("n"), F.sum(F.col("y").cast("long")).alias("k"))
    # every class and threshold has a row, also where no score falls
    steps = [(c, i, 0, 0) for c in classes for i in range(len(percents) + 1)]
    histogram = histogram.unionByName(df.sparkSession.createDataFrame(steps, "class string, below int, n long, k long"))
    histogram = histogram.groupBy("class", "below").agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
    from_top = Window.partitionBy("class").orderBy(F.desc("below"))
    totals = histogram.select(
        "class",
        "below",
        F.sum("n").over(from_top).alias("flagged"),
        F.sum("k").over(from_top).alias("hits"),
        F.sum("k").over(Window.partitionBy("class")).alias("targets"),
    )
    return totals.where("below > 0").select(
        "class",
        F.element_at(F.array(*[F.lit(Decimal(p) / 100).cast("decimal(3,2)") for p in percents]), F.col("below")).alias("threshold"),
        "flagged",
        "hits",
        F.when(F.col("flagged") > 0, F.col("hits") / F.col("flagged")).alias("precision"),
        F.when(F.col("targets") > 0, F.col("hits") / F.col("targets")).alias("recall"),
    )
