"""Connected components of an undirected graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.llm.tables import join_by_frequency, stored


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    around = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low"))).toDF("node", "other")
    least = around.groupBy("node").agg(F.min("other").alias("least"), F.count("*").alias("n")).select("node", F.least("node", "least").alias("least"), "n")
    # the smallest node of a large group has a link to each member
    joined = join_by_frequency(around, stored(least, "component-nodes"), "node", "n")
    return joined.where("other > node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.unionByName(least.select("high", F.col("least").alias("low"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every linked node but the smallest of its component, which names it.

    ``links`` has the node ids ``high, low`` with ``high > low``.  Each round is a few
    aggregations and joins over the links, and the number of rounds grows with the
    logarithm of the longest path; only a checksum reaches the driver.
    """
    before = None
    while True:
        links = stored(_small_star(_large_star(links)), "component-links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
        before = state
