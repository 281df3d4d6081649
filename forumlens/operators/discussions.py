"""Do replies take on the sentiment of the comment they answer?"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.operators import joins
from forumlens.operators.threads import REPLY_PREFIX


def reply_echo(flagged: DataFrame, classes: Mapping[str, str]) -> DataFrame:
    """``class, pairs, both_flagged, expected, echo``: how much more often both have a flag than their story explains.

    ``flagged`` has ``id, parent_id, link_id`` and the 0/1 flag column that ``classes`` names
    for each class, one row per comment.  ``expected`` is the number of pairs that would both
    have the flag if replies and parents were paired at random within their story.

    Replies to absent comments, to themselves or without a ``link_id`` form no pair.  Without
    pairs all counts are 0 and ``echo`` is NULL.
    """
    own_name = F.concat(F.lit(REPLY_PREFIX), F.col("id"))
    parents = flagged.select(own_name.alias("__parent"), *[F.col(f).alias(f"__{f}") for f in classes.values()])
    replies = flagged.where(F.col("link_id").isNotNull() & (F.col("parent_id") != own_name))
    pairs = joins.skew_aware_join(replies, parents, "parent_id", "__parent", salt_cols=("id",))
    sums = [F.sum(c).alias(f"{c}_sum") for f in classes.values() for c in (f, f"__{f}")]
    both = [F.sum(F.col(f) * F.col(f"__{f}")).alias(f"{f}_both") for f in classes.values()]
    stories = pairs.groupBy("link_id").agg(F.count("*").alias("pairs"), *sums, *both)

    def summary(name: str, f: str) -> F.Column:
        by_chance = F.col(f"{f}_sum") * F.col(f"__{f}_sum") / F.col("pairs")
        return F.struct(
            F.lit(name).alias("class"),
            F.coalesce(F.sum("pairs"), F.lit(0)).alias("pairs"),
            F.coalesce(F.sum(f"{f}_both"), F.lit(0)).alias("both_flagged"),
            F.coalesce(F.sum(by_chance), F.lit(0.0)).alias("expected"),
        )

    rows = stories.agg(F.array(*[summary(name, f) for name, f in classes.items()]).alias("rows")).select(F.inline("rows"))
    return rows.withColumn("echo", F.col("both_flagged") / F.nullif("expected", F.lit(0.0)))
