"""Which terms set a group of comments apart: each term's share of the difference in mean model score."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlens.operators import joins


def rate_drivers(rows: DataFrame, weights: DataFrame, weight_cols: dict[str, str], group: str = "state", k: int = 10) -> DataFrame:
    """Per group and class the ``k`` terms with the greatest effect: ``group, class, rank, term, weight, state_share, all_share, effect``.

    ``rows`` has ``group``, ``grams`` and ``times``, how often the row counts; ``weights`` has
    ``term`` and each class's weight column.  ``effect`` is the weight times the difference
    between the share of the group's rows that hold the term and the share of all rows,
    rounded to 9 decimals; ties go by term.  A term that a group never uses has a share of 0
    there and counts like any other.  Groups must be few (such as states): their totals are
    inlined, so every term is held against all groups in its own row, without a join.
    """
    totals = {r[group]: r["n"] for r in rows.groupBy(group).agg(F.sum("times").alias("n")).collect()}
    everything = sum(totals.values())
    known = joins.join_terms(rows.select(group, "times", F.explode_outer(F.array_distinct("grams")).alias("__term")), weights.withColumn("__known", F.lit(True)), ["__known"])
    counts = known.where("__known").groupBy(group, F.col("__term").alias("term")).agg(F.sum("times").alias("n"))
    by_term = counts.groupBy("term").agg(F.map_from_entries(F.collect_list(F.struct(group, "n"))).alias("used"), F.sum("n").alias("all_n"))
    per_term = weights.select("term", *weight_cols.values()).join(by_term, "term", "left")
    groups = F.array(*[F.struct(F.lit(g).alias(group), F.lit(n).alias("total")) for g, n in sorted(totals.items())])
    if not totals:
        groups = F.array().cast(f"array<struct<{group}: string, total: bigint>>")
    spread = per_term.select("*", F.inline(groups))
    state_share = F.coalesce(F.col("used")[F.col(group)], F.lit(0)) / F.col("total")
    all_share = F.coalesce("all_n", F.lit(0)) / F.lit(everything or 1)
    classes = F.array(*[F.struct(F.lit(c).alias("class"), F.col(w).alias("weight")) for c, w in weight_cols.items()])
    shares = spread.select(group, "term", state_share.alias("state_share"), all_share.alias("all_share"), F.inline(classes))
    # adding 0 turns a negative zero into a plain one
    effects = shares.withColumn("effect", F.round(F.col("weight") * (F.col("state_share") - F.col("all_share")), 9) + F.lit(0.0))
    rank = F.row_number().over(Window.partitionBy(group, "class").orderBy(F.abs("effect").desc(), "term"))
    return effects.withColumn("rank", rank).where(F.col("rank") <= k).select(group, "class", "rank", "term", "weight", "state_share", "all_share", "effect")
