"""Reply chains: the top-level comment and the reply depth of every comment, by pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.operators import joins
from forumlens.session import cut_lineage

TOP_PREFIX, REPLY_PREFIX = "t3_", "t1_"


def first_pointers(comments: DataFrame) -> DataFrame:
    """``id, up, depth, top_id``: a top-level comment knows its thread, a reply only points one step up.

    Of several copies of a comment the latest counts.  A ``parent_id`` of any other form leads nowhere.
    """
    parents = comments.groupBy("id").agg(F.max_by("parent_id", "retrieved_on").alias("parent_id"))
    top, reply = F.col("parent_id").startswith(TOP_PREFIX), F.col("parent_id").startswith(REPLY_PREFIX)
    return parents.select(
        "id",
        F.when(reply, F.substring("parent_id", len(REPLY_PREFIX) + 1, 2**31 - 1)).alias("up"),
        F.when(top, 0).when(reply, 1).alias("depth"),
        F.when(top, F.col("id")).alias("top_id"),
    )


def jump(pointers: DataFrame, broadcast: bool | None = None) -> DataFrame:
    """Let every open pointer take over the pointer of the comment it points to, which doubles its reach.

    Settled comments meet themselves and stay as they are.  A comment that many others
    point to is spread over several tasks.
    """
    aim = pointers.select(F.col("id").alias("__id"), F.col("up").alias("__up"), F.col("depth").alias("__depth"), F.col("top_id").alias("__top"))
    if broadcast is None:
        broadcast = joins.fits_broadcast(aim)
    aimed = pointers.withColumn("__key", F.coalesce("up", "id"))
    hot = [] if broadcast else joins.hot_keys(aimed, "__key")
    joined = joins.skew_aware_join(aimed, aim, "__key", "__id", "left", hot=hot, salt_cols=("id",), broadcast=broadcast)
    depth = F.when(F.col("up").isNull(), F.col("depth")).otherwise(F.col("depth") + F.col("__depth"))
    return joined.select("id", F.col("__up").alias("up"), depth.alias("depth"), F.col("__top").alias("top_id"))


def comment_threads(comments: DataFrame, broadcast: bool | None = None) -> DataFrame:
    """``id, top_id, depth`` of every distinct comment id; a top-level comment has depth 0.

    Both are NULL where the chain never reaches a top-level comment: a parent is missing,
    a ``parent_id`` has another form, or replies form a loop.  Chains may have any length:
    the number of rounds grows with the logarithm of the longest.  A chain that is still
    open after a round that settled none can only lead into a loop, since some comment
    further up any other chain would have been settled.
    """
    pointers = cut_lineage(first_pointers(comments))
    still_open = pointers.where("up IS NOT NULL").count()
    while still_open:
        pointers = cut_lineage(jump(pointers, broadcast))
        before, still_open = still_open, pointers.where("up IS NOT NULL").count()
        if still_open == before:
            break
    reached = F.col("top_id").isNotNull()
    return pointers.select("id", "top_id", F.when(reached, F.col("depth")).cast("int").alias("depth"))
