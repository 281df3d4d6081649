"""A stored history of keyed records: every version with the time for which it was valid.

The history is a folder of generations.  Adding a batch writes one more, which holds all
versions of the ids that the batch tells something new about; the latest generation of an
id counts.  Nothing written is ever changed, and a batch costs as much as its ids do.

Every version keeps the times of all copies that showed it.  So a late copy can still split
a version in two, and the order of the batches makes no difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from forumlens.session import cut_lineage


def versions(copies: DataFrame, key: str = "id", order: str = "retrieved_on") -> DataFrame:
    """One row per version: its first copy, ``seen`` (the times of all its copies) and ``valid_to``.

    A copy that equals the one before it in all columns but ``order`` starts no version; NULL
    equals NULL.  Copies equal in ``key`` and ``order`` must be identical and count once.
    """
    values = F.struct(*[c for c in copies.columns if c not in (key, order)])
    by_time = Window.partitionBy(key).orderBy(order)
    starts = copies.withColumn("starts", ~F.lag(values).over(by_time).eqNullSafe(values))
    since = starts.withColumn("since", F.max(F.when(F.col("starts"), F.col(order))).over(by_time))
    seen = since.withColumn("seen", F.sort_array(F.collect_set(order).over(Window.partitionBy(key, "since"))))
    first = seen.where("starts").select(*copies.columns, "seen")
    return first.withColumn("valid_to", F.lead(order).over(by_time))


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _latest_generation(rows: DataFrame, key: str) -> DataFrame:
    latest = F.max("generation").over(Window.partitionBy(key))
    return rows.withColumn("latest", latest).where("generation = latest").drop("latest", "generation")


def add_batch(batch: DataFrame, path: str, key: str = "id", order: str = "retrieved_on") -> None:
    """Add a batch of copies to the history at ``path``, which the first batch creates.

    Copies may come in any order and again; a batch with nothing new writes nothing.  Rows
    without ``key`` or ``order`` have no place in a history and are left out.  All versions of
    an id are written by one task, so after a run cut short the same batch can be added again.
    """
    spark = batch.sparkSession
    batch = batch.where(F.col(key).isNotNull() & F.col(order).isNotNull())
    stored = _stored(spark, path)
    if stored is None:
        versions(batch, key, order).write.parquet(f"{path}/generation=0")
        return
    known = stored.select(key, F.explode("seen").alias(order))
    new = cut_lineage(batch.join(known, [key, order], "left_anti"))
    if new.isEmpty():
        return
    earlier = _latest_generation(stored.join(new.select(key).distinct(), key, "left_semi"), key)
    earlier = earlier.withColumn(order, F.explode("seen")).select(batch.columns)
    generation = stored.agg(F.max("generation")).first()[0] + 1
    versions(earlier.unionByName(new), key, order).write.parquet(f"{path}/generation={generation}")


def read_history(spark: SparkSession, path: str, key: str = "id") -> DataFrame:
    """Every version with its columns as of its first copy, and ``valid_to``, NULL for the last one."""
    return _latest_generation(spark.read.parquet(path), key).drop("seen")


def as_of(history: DataFrame, time: int, order: str = "retrieved_on") -> DataFrame:
    """The records as they were last seen at ``time``, one row per key seen by then."""
    return history.where((F.col(order) <= time) & (F.col("valid_to").isNull() | (F.col("valid_to") > time))).drop("valid_to")
