"""Mix sources to target weights by Pareto order sampling.

A source's target is shared among its documents by their preference, which gives
the number of copies expected of each.  Its whole part is certain.  The fraction is
the probability of one more copy, drawn as a sample of fixed size: documents are
ranked by their random odds divided by their inclusion odds, and the lowest ranks
are taken until their words fill the rest of the target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlens.llm.tables import stored

#: Rank intervals per source; only the interval in which a sample ends is sorted.
RANK_CELLS = 4096

#: Steps per doubling to which preferences are rounded, so that a source has few distinct ones.
PREFERENCE_STEPS = 8


def source_key(source: str = "source") -> F.Column:
    """A join key that keeps a NULL source apart from every named one."""
    return F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))


def cyclic_weights(sources: DataFrame, cycle: list[float]) -> DataFrame:
    """Give sources the weights of ``cycle`` in turn, by code point with NULL last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    pick = F.element_at(F.array(*[F.lit(float(w)) for w in cycle]), (place % len(cycle) + 1).cast("int"))
    return sources.select("source", pick.alias("weight"))


def with_level(rows: DataFrame, group: list[str], amount: F.Column) -> DataFrame:
    """Add ``level``: what one unit of ``weight`` gets when ``amount`` is shared within each group.

    No row gets more than its ``cap``; the excess goes to the others by weight.  Rows are
    capped in the order of cap / weight, so one pass over the sorted rows finds the level at
    which no other is above its cap.  It is NULL where all rows are capped.
    """
    fill = F.col("cap") / F.nullif("weight", F.lit(0))
    order = Window.partitionBy(*group).orderBy(fill, "weight")
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    capped_before = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    shares = rows.withColumn("open_level", (amount - capped_before) / F.nullif(open_weight, F.lit(0)))
    return shares.withColumn("level", F.max(F.when(fill > F.col("open_level"), F.col("open_level"))).over(Window.partitionBy(*group))).drop("open_level")


def capped_targets(sources: DataFrame, growth: float, max_copies: int) -> DataFrame:
    """Share ``growth`` times all words among sources by weight.

    ``sources`` has ``source, source_size, weight``, one row per source.  No target
    exceeds ``max_copies`` times its source's size; the excess goes to the other
    sources by weight.
    """
    capped = sources.withColumn("cap", F.col("source_size") * float(max_copies))
    shared = with_level(capped, [], F.sum("source_size").over(Window.partitionBy()) * growth)
    return shared.select(source_key().alias("key"), "source_size", F.least("cap", F.col("level") * F.col("weight")).alias("target"))


def mix_sources(documents: DataFrame, weights: DataFrame, growth: float = 1.5, max_copies: int = 2, seed: int = 7) -> DataFrame:
    """How often each document enters a mix whose sources meet their target sizes.

    ``documents`` needs ``doc_id, source, size`` (size in words) and may have
    ``preference``: a document with twice the preference is expected twice as often, up
    to ``max_copies``.  Preferences are positive and rounded to an eighth of a doubling;
    NULL or absent counts as 1.  ``weights`` has ``source, weight``, one row per source;
    weights are positive.  Returns ``doc_id, size, source_size, target, expected, copies``.

    Repeated rows are each placed alone; documents of size 0 or NULL count as empty
    and never move a target; a NULL source is a source of its own; an empty table
    gives an empty result.  The draw depends on ``doc_id`` and ``seed`` only, so
    reruns agree.
    """
    preference = F.coalesce(F.col("preference"), F.lit(1.0)) if "preference" in documents.columns else F.lit(1.0)
    sized = stored(
        documents.select(
            "doc_id",
            source_key().alias("key"),
            "source",
            F.coalesce("size", F.lit(0)).cast("long").alias("size"),
            F.round(F.log2(preference) * PREFERENCE_STEPS).cast("int").alias("step"),
        ),
        "mix-sizes",
    )
    classes = sized.groupBy("key", "source", "step").agg(F.sum("size").alias("class_size"))
    sizes = classes.groupBy("key", "source").agg(F.sum("class_size").alias("source_size"))
    targets = capped_targets(
        sizes.join(weights.select(source_key().alias("key"), "weight"), "key").select("source", "source_size", "weight"), growth, max_copies
    )
    liking = F.pow(F.lit(2.0), F.col("step") / PREFERENCE_STEPS)
    shares = classes.join(targets, "key").withColumn("cap", F.col("class_size") * float(max_copies)).withColumn("weight", F.col("class_size") * liking)
    expected = F.when(F.col("source_size") > 0, F.least(F.lit(float(max_copies)), F.col("level") * liking)).otherwise(0.0)
    expected = with_level(shares, ["key"], F.col("target")).withColumn("expected", expected).withColumn("whole", F.floor("expected"))
    expected = stored(expected.select("key", "step", "class_size", "source_size", "target", "expected", "whole"), "mix-expected")

    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 12) + 0.5) / float(1 << 52)
    chance = F.col("expected") - F.col("whole")
    # NULL where no further copy can be drawn
    rank = F.when(chance > 0, uniform / (1 - uniform) / (chance / (1 - chance)))
    ranked = sized.join(F.broadcast(expected), ["key", "step"]).withColumn("rank", rank)
    ranked = ranked.withColumn("cell", F.floor(F.col("rank") / (1 + F.col("rank")) * RANK_CELLS))

    cells = ranked.where("rank IS NOT NULL").groupBy("key", "cell").agg(F.sum("size").alias("cell_size"))
    rests = expected.groupBy("key").agg((F.first("target") - F.sum(F.col("whole") * F.col("class_size"))).alias("rest"))
    before = F.sum("cell_size").over(Window.partitionBy("key").orderBy("cell")) - F.col("cell_size")
    last = (
        cells.select("key", "cell", before.alias("before"))
        .join(rests, "key")
        .where(F.col("before") < F.col("rest"))
        .groupBy("key")
        .agg(F.max(F.struct("cell", "before", "rest")).alias("last"))
    )
    last = stored(last.select("key", F.col("last.cell").alias("last_cell"), "last.before", "last.rest"), "mix-last-cells")

    placed = ranked.join(F.broadcast(last), "key", "left")
    in_order = Window.partitionBy("key").orderBy("rank", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    # a document enters if its middle word lies within the rest of the target
    middle = F.col("before") + F.sum("size").over(in_order) - F.col("size") / 2
    edge = placed.where(F.col("cell") == F.col("last_cell")).withColumn("drawn", (middle < F.col("rest")).cast("int"))
    sure = placed.where(~F.col("cell").eqNullSafe(F.col("last_cell")) | F.col("cell").isNull()).withColumn(
        "drawn", F.coalesce((F.col("cell") < F.col("last_cell")).cast("int"), F.lit(0))
    )
    return sure.unionByName(edge).select("doc_id", "size", "source_size", "target", "expected", (F.col("whole") + F.col("drawn")).cast("int").alias("copies"))
