"""Streaming jobs: deduplicated ingest, running rates, hourly volume and model scoring.

All jobs read comment files from a folder as a stream and keep their
progress in a checkpoint folder, so a stopped job restarts where it ended.
Results are written so that replaying a micro-batch after a failure changes
nothing:

* ingest appends each micro-batch to a keyed log read as "latest crawl wins";
* running rates keep a table of totals: each micro-batch adds its sums to the
  totals from before its epoch and appends those of its own keys, read as the
  latest epoch per key, so a replayed epoch writes identical rows;
* hourly volume is a native streaming aggregation over event-time windows
  without a watermark, so late rows are always counted; updated windows are
  appended with their epoch and read as the latest epoch per window;
* scoring appends to a Parquet file sink, whose commit log makes it
  exactly-once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forumlens import schemas
from forumlens.operators import facts
from forumlens.operators.model import pipeline_scorer
from forumlens.sources.upsert import read_keyed_table, upsert_latest


# Bytes of files that a micro-batch takes at most; a larger file is a batch of its own.
BATCH_BYTES = 4 << 30

# Tasks per core that share the scoring of a micro-batch, so that uneven ones even out.
TASKS_PER_CORE = 4


def comment_stream(spark: SparkSession, folder: str, max_bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """Comment Parquet files under ``folder`` (any depth) as a stream with the comments schema.

    Batches are bounded by bytes, not by files: every batch reads the stories, so many
    small ones would cost far more than their comments and leave most of the cluster idle.
    """
    return (
        spark.readStream.schema(schemas.COMMENTS)
        .option("maxBytesPerTrigger", max_bytes_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(folder)
    )


def _dealt_out(comments: DataFrame) -> DataFrame:
    """The same rows in equal shares for all cores.

    A file is read by one task for each of its row groups, often fewer than there are cores,
    and taking texts apart costs far more than moving them.
    """
    return comments.repartition(TASKS_PER_CORE * comments.sparkSession.sparkContext.defaultParallelism)


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def start_comment_ingest(stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Upsert every micro-batch into the keyed comments table at ``table_path``."""

    def merge(batch: DataFrame, epoch_id: int) -> None:
        upsert_latest(batch, table_path)

    return _start(stream.writeStream.foreachBatch(merge), checkpoint, available_now)


def start_running_rates(
    stream: DataFrame,
    table_path: str,
    checkpoint: str,
    key: str,
    score_batch: Callable[[DataFrame], DataFrame],
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the totals ``n, pos, neg`` of every ``key`` up to date in the table at ``table_path``, batch by batch.

    ``score_batch`` turns arriving comments into flagged rows.  :func:`running_rates` reads the
    table at any time.
    """

    def merge(batch: DataFrame, epoch_id: int) -> None:
        flagged = score_batch(_dealt_out(batch))
        totals = flagged.groupBy(key).agg(F.count(F.lit(1)).alias("n"), *[F.sum(F.col(c).cast("long")).alias(c) for c in ("pos", "neg")])
        before = read_keyed_table(batch.sparkSession, table_path, key, "epoch", below=epoch_id)
        if before is not None:
            earlier = before.select(F.col(key).alias("__key"), F.struct("n", "pos", "neg").alias("earlier"))
            sums = [(F.col(c) + F.coalesce(F.col(f"earlier.{c}"), F.lit(0))).alias(c) for c in ("n", "pos", "neg")]
            totals = totals.join(earlier, F.col(key).eqNullSafe(F.col("__key")), "left").select(key, *sums)
        totals.withColumn("epoch", F.lit(epoch_id).cast("long")).write.mode("append").parquet(table_path)

    return _start(stream.writeStream.foreachBatch(merge), checkpoint, available_now)


def running_rates(spark: SparkSession, table_path: str, key: str, out_key: str | None = None) -> DataFrame:
    """``key, Positive, Negative`` as of the last finished micro-batch."""
    totals = read_keyed_table(spark, table_path, key, "epoch")
    return totals.select(F.col(key).alias(out_key or key), *[(F.col(c) / F.col("n")).alias(name) for c, name in (("pos", "Positive"), ("neg", "Negative"))])


def start_hourly_volume(stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running count of comments per UTC hour of posting time; no watermark, so late rows still count."""
    counts = stream.groupBy(F.window(F.timestamp_seconds("created_utc"), "1 hour").alias("w")).agg(F.count(F.lit(1)).alias("comments"))
    counts = counts.select(F.col("w.start").alias("window_start"), "comments")

    def merge(batch: DataFrame, epoch_id: int) -> None:
        upsert_latest(batch.withColumn("epoch", F.lit(epoch_id).cast("long")), table_path, "window_start", "epoch")

    return _start(counts.writeStream.outputMode("update").foreachBatch(merge), checkpoint, available_now)


def hourly_volume(spark: SparkSession, table_path: str) -> DataFrame:
    t = read_keyed_table(spark, table_path, "window_start", "epoch")
    return t.select("window_start", "comments")


def start_stream_scoring(
    stream: DataFrame,
    submissions: DataFrame,
    names: DataFrame,
    pipeline,
    out_path: str,
    checkpoint: str,
    available_now: bool = True,
    pos_threshold: float = facts.POSITIVE_THRESHOLD,
    neg_threshold: float = facts.NEGATIVE_THRESHOLD,
) -> StreamingQuery:
    """Score arriving comments with a loaded pipeline, join their stories, append flagged facts to a Parquet sink."""
    scored = facts.model_scored_facts(_dealt_out(stream), submissions, names, pipeline_scorer(pipeline), hot=(), pos_threshold=pos_threshold, neg_threshold=neg_threshold)
    w = scored.select(*facts.SCORED_COLUMNS).writeStream.format("parquet").option("path", out_path).outputMode("append")
    return _start(w, checkpoint, available_now)
