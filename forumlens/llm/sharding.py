"""Balanced shards by longest-processing-time scheduling of groups that stay together."""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlens.llm.tables import stored

#: Small groups are scheduled in hash parcels, at least so many in all and for each shard; a group of over 1/HEAVY_PARTS of a shard is a parcel of its own.
PARCELS, PARCELS_PER_SHARD = 4096, 170
HEAVY_PARTS = 256
#: Rows numbered by one window partition.
ROWS_PER_CELL = 100_000


def longest_first(parcels: list[tuple[int, str]], shards: int) -> dict[str, int]:
    """Assign (size, name) parcels, largest first, each to the shard with the least load."""
    heap = [(0, shard) for shard in range(shards)]
    placed = {}
    for size, name in sorted(parcels, key=lambda p: (-p[0], p[1])):
        load, shard = heap[0]
        placed[name] = shard
        heapq.heapreplace(heap, (load + size, shard))
    return placed


def balanced_shards(documents: DataFrame, shards: int) -> DataFrame:
    """Put every document into one of ``shards`` shards of nearly equal size.

    ``documents`` needs ``doc_id, together, size``; rows with equal ``together`` (a
    string, NULL counts as one value) share a shard.  Returns ``doc_id, shard, slot``
    with slots gapless from 0 in each shard, beside all other columns but earlier ``shard`` and
    ``slot`` ones, which these replace.

    The parcels that reach the driver grow with the number of shards, at most
    ``HEAVY_PARTS + PARCELS_PER_SHARD`` for each (or ``PARCELS`` small ones in all), and
    not with the number of groups.  A single group larger than a fair share still stays
    whole and then makes the largest shard.  An empty table gives an empty result.
    """
    spark = documents.sparkSession
    carried = F.struct(*[c for c in documents.columns if c not in ("doc_id", "together", "size", "shard", "slot")], F.lit(None).alias("_")).alias("carried")
    rows = stored(documents.select("doc_id", F.coalesce("together", F.lit("")).alias("together"), "size", carried), "shard-rows")
    heavy_size = (rows.agg(F.sum("size")).first()[0] or 0) / (shards * HEAVY_PARTS)
    groups = rows.groupBy("together").agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
    parcel = F.pmod(F.xxhash64("together"), F.lit(max(PARCELS, shards * PARCELS_PER_SHARD))).cast("string")
    heavy = F.when(F.col("size") > heavy_size, F.col("together"))
    parcels = (
        groups.select(heavy.alias("heavy"), parcel.alias("parcel"), "size", "rows")
        .groupBy("heavy", F.when(F.col("heavy").isNull(), F.col("parcel")).alias("parcel"))
        .agg(F.sum("size").alias("size"), F.sum("rows").alias("rows"))
        .collect()
    )
    # names of heavy groups are marked, so that none equals a parcel's number
    named = [(p["size"], f"={p['heavy']}" if p["parcel"] is None else p["parcel"], p) for p in parcels]
    shard_of = longest_first([(size, name) for size, name, _ in named], shards)
    plan = spark.createDataFrame(
        [(name, p["heavy"], shard_of[name], -(-p["rows"] // ROWS_PER_CELL)) for _, name, p in named],
        "parcel string, heavy string, shard int, cells long",
    )
    own = F.broadcast(plan.where("heavy IS NOT NULL").select(F.col("heavy").alias("together"), F.col("parcel").alias("own_parcel")))
    celled = (
        rows.join(own, "together", "left")
        .withColumn("parcel", F.coalesce("own_parcel", parcel))
        .join(F.broadcast(plan.select("parcel", "shard", "cells")), "parcel")
        .withColumn("cell", F.pmod(F.xxhash64("doc_id"), F.col("cells")))
        .drop("own_parcel", "cells")
    )
    counts = celled.groupBy("shard", "parcel", "cell").agg(F.count("*").alias("n"))
    first = F.sum("n").over(Window.partitionBy("shard").orderBy("parcel", "cell")) - F.col("n")
    starts = counts.select("parcel", "cell", first.alias("first"))
    number = F.row_number().over(Window.partitionBy("parcel", "cell").orderBy("doc_id")) - 1
    return (
        celled.withColumn("number", number)
        .join(starts, ["parcel", "cell"])
        .withColumn("slot", F.col("first") + F.col("number"))
        .select("doc_id", "together", "size", *[F.col(f"carried.`{c}`") for c in documents.columns if c in rows.schema["carried"].dataType.names], "shard", "slot")
    )
