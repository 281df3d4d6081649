"""Changes over time: days on which a rate broke from its recent level, and drift of the scores."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlens.session import cut_lineage

#: Score bins that drift compares, of equal width between 0 and 1.
BINS = 10


def break_days(facts: DataFrame, classes: Mapping[str, str], limit: float = 3.0, days_before: int = 28) -> DataFrame:
    """Days whose rate lies more than ``limit`` standard errors from that of the ``days_before`` calendar days before.

    ``facts`` has ``day, title`` and the 0/1 flag column that ``classes`` names for each class.
    Each break names the title that moved the rate most: its pull is the sum of its flags less
    the number expected, and of equal pulls the smaller title counts.  ``rate_without`` is the
    day's rate without that title.  A day without rows before it, or with none or all of them
    flagged, has no level to break from.

    Facts are counted per day and title first, so a day on which one title holds most rows costs no more than others.
    """
    counts = facts.groupBy("day", "title").agg(F.count("*").alias("title_rows"), *[F.sum(f).alias(f) for f in classes.values()])
    by_class = F.array(*[F.struct(F.lit(name).alias("class"), F.col(f).alias("title_flagged")) for name, f in classes.items()])
    counts = cut_lineage(counts.select("day", "title", "title_rows", F.inline(by_class)))

    recent = Window.partitionBy("class").orderBy(F.unix_date("day")).rangeBetween(-days_before, -1)
    days = counts.groupBy("class", "day").agg(F.sum("title_rows").alias("n"), F.sum("title_flagged").alias("flagged"))
    days = days.withColumn("rate", F.col("flagged") / F.col("n")).withColumn("base", F.sum("flagged").over(recent) / F.sum("n").over(recent))
    error = F.sqrt(F.col("base") * (1 - F.col("base")) / F.col("n"))
    z = F.when((F.col("base") > 0) & (F.col("base") < 1), F.round((F.col("rate") - F.col("base")) / error, 9))
    breaks = days.withColumn("z", z).where(F.abs("z") > limit)

    pull = F.round(F.col("title_flagged") - F.col("base") * F.col("title_rows"), 9) * F.signum("z")
    most = F.min(F.struct((-pull).alias("against"), "title", "title_rows", "title_flagged")).alias("most")
    found = counts.join(breaks, ["class", "day"]).groupBy("day", "class", "n", "flagged", "rate", "base", "z").agg(most)
    others = F.nullif(F.col("n") - F.col("most.title_rows"), F.lit(0))
    return found.select(
        F.col("day").alias("date"),
        "class",
        "n",
        "rate",
        "base",
        "z",
        "most.title",
        "most.title_rows",
        ((F.col("flagged") - F.col("most.title_flagged")) / others).alias("rate_without"),
    )


def _bin_counts(scored: DataFrame, keys: list[str], classes: Mapping[str, str]) -> DataFrame:
    """Per group and class: rows, the sum of the scores, rows without a known term, and the rows in each bin."""
    by_class = F.array(*[F.struct(F.lit(name).alias("class"), F.col(p).alias("p")) for name, p in classes.items()])
    rows = scored.select(*keys, "copies", "known", F.inline(by_class)).withColumn("bin", F.least(F.floor(F.col("p") * BINS), F.lit(BINS - 1)))
    in_bins = [F.sum(F.when(F.col("bin") == i, F.col("copies")).otherwise(0)) for i in range(BINS)]
    return rows.groupBy(*keys, "class").agg(
        F.sum("copies").alias("rows"),
        F.sum(F.col("p") * F.col("copies")).alias("total_p"),
        F.sum(F.when(F.col("known") == 0, F.col("copies")).otherwise(0)).alias("unknown"),
        F.array(*in_bins).alias("bins"),
    )


def score_drift(scored: DataFrame, learned: DataFrame, classes: Mapping[str, str]) -> DataFrame:
    """``month, class, rows, mean_p, unknown_share, drift``: how far each month's scores are from those learned from.

    Both tables have ``copies`` (how many equal rows a row stands for), ``known`` (its number
    of known terms) and the score column that ``classes`` names for each class; ``scored`` has
    ``month`` too.  ``drift`` compares the shares of the score bins (population stability
    index); half a row is added to every bin, so that empty ones can be compared.  Without any
    row learned from, there is nothing to compare with and the result is empty.
    """
    def share(bins: str, rows: str) -> F.Column:
        return F.transform(bins, lambda n: (n + 0.5) / (F.col(rows) + BINS / 2))

    before = _bin_counts(learned, [], classes).select("class", share("bins", "rows").alias("t"))
    months = _bin_counts(scored, ["month"], classes).withColumn("m", share("bins", "rows")).join(F.broadcast(before), "class")
    parts = F.zip_with("m", "t", lambda m, t: (m - t) * F.log(m / t))
    return months.select(
        "month",
        "class",
        "rows",
        (F.col("total_p") / F.col("rows")).alias("mean_p"),
        (F.col("unknown") / F.col("rows")).alias("unknown_share"),
        F.aggregate(parts, F.lit(0.0), lambda total, part: total + part).alias("drift"),
    )
