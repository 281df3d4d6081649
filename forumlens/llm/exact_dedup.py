"""Exact deduplication as a stateful stream over content digests.

Every document reports its digest, identifier and where its content lies.  A
stream keeps one state row per digest, on disk (RocksDB) and without expiry, so
later arrivals meet all earlier ones.  A digest that is met again is only a hit:
the full bytes of hits are fetched by their location and compared.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.llm.tables import join_by_frequency, stored
from forumlens.session import scratch_path

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: State on disk, without space set aside ahead for each of its many partitions.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def normalized(text: str = "text") -> F.Column:
    """The text with A-Z lower-cased and nothing else changed; NULL counts as empty."""
    return F.translate(F.coalesce(F.col(text), F.lit("")), _UPPER, _LOWER)


def sha256(content: F.Column) -> F.Column:
    return F.sha2(content.cast("binary"), 256)


def update_seen(arrivals: DataFrame, state_dir: str, table_dir: str) -> None:
    """Run the arrivals (a stream of ``digest, doc_id, file, row``) through the digest state.

    ``state_dir`` keeps the state: a later call with the same folder goes on from it.
    Digests that changed are written to ``table_dir``, one folder per micro-batch, so a
    batch that is repeated after a failure replaces its own rows only.
    """
    spark = arrivals.sparkSession
    seen = arrivals.groupBy("digest").agg(F.count("*").alias("n"), F.max(F.struct("doc_id", "file", "row")).alias("keeper"))

    def write(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{table_dir}/batch={batch}")

    before = {key: spark.conf.get(key, None) for key in _STATE_SETTINGS}
    for key, value in _STATE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        stream = seen.writeStream.outputMode("update").foreachBatch(write)
        stream.option("checkpointLocation", state_dir).trigger(availableNow=True).start().awaitTermination()
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def read_seen(spark: SparkSession, table_dir: str) -> DataFrame:
    """``digest, n, keeper`` as of the last micro-batch: counts only grow, so a digest's largest row is its latest."""
    schema = "digest string, n long, keeper struct<doc_id: long, file: string, row: long>, batch int"
    latest = spark.read.schema(schema).parquet(table_dir).groupBy("digest").agg(F.max(F.struct("n", "keeper")).alias("latest"))
    return latest.select("digest", "latest.*")


def find_exact_copies(documents: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Group documents whose texts are equal but for the case of A-Z; the largest ``doc_id`` stays.

    ``documents`` needs ``doc_id, text`` and must be read from files, whose names and row
    numbers locate the content.  Returns one row per document: ``doc_id, keep_id,
    group_size, kept, digest`` and the location ``file, row``.  ``digest`` maps the
    normalized text to a string.

    NULL texts are equal to empty ones.  Of rows that repeat a ``doc_id`` with the same
    text exactly one is kept.  An empty table gives an empty result.
    """
    spark = documents.sparkSession
    source = documents.metadataColumn("_metadata")
    place = [source["file_path"].alias("file"), source["row_index"].alias("row")]
    feed, seen_dir = scratch_path(spark, "dedup-feed"), scratch_path(spark, "dedup-seen")
    documents.select(F.col("doc_id").cast("long"), digest(normalized()).alias("digest"), *place).write.parquet(feed)
    arrivals = spark.read.parquet(feed)
    if arrivals.isEmpty():
        return arrivals.selectExpr("doc_id", "doc_id AS keep_id", "1L AS group_size", "true AS kept", "digest", "file", "row")
    update_seen(spark.readStream.schema(arrivals.schema).parquet(feed), scratch_path(spark, "dedup-state"), seen_dir)
    seen = stored(read_seen(spark, seen_dir), "dedup-digests")
    matched = stored(join_by_frequency(arrivals, seen, "digest", "n"), "dedup-matched")

    hits = matched.where("n > 1").select("doc_id", "digest", "file", "row")
    content = documents.select(normalized().alias("content"), *place)

    def variants(hits: DataFrame) -> DataFrame:
        keeper = F.max(F.struct("doc_id", "file", "row")).alias("keeper")
        counted = content.join(hits, ["file", "row"]).groupBy("digest", "content")
        return counted.agg(F.count("*").alias("n"), keeper)

    different = content.join(hits, ["file", "row"]).select("digest", "content").distinct().groupBy("digest").count().where("count > 1")
    collided = stored(different.select("digest"), "dedup-collisions")
    if not collided.isEmpty():
        mixed = hits.join(collided, "digest")
        told_apart = content.join(mixed, ["file", "row"]).join(variants(mixed), ["digest", "content"]).select(matched.columns)
        matched = matched.join(collided, "digest", "left_anti").unionByName(told_apart)
    return matched.select(
        "doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        F.col("n").alias("group_size"),
        (F.struct("doc_id", "file", "row") == F.col("keeper")).alias("kept"),
        "digest",
        "file",
        "row",
    )


def drop_exact_copies(documents: DataFrame) -> DataFrame:
    """The rows of ``documents``, all columns unchanged, that :func:`find_exact_copies` keeps."""
    source = documents.metadataColumn("_metadata")
    dropped = find_exact_copies(documents).where("NOT kept")
    return documents.join(dropped, (source["file_path"] == dropped["file"]) & (source["row_index"] == dropped["row"]), "left_anti")
