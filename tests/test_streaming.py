import os

from pyspark.sql import functions as F

from forumlens import schemas
from forumlens.streaming import jobs


def _rows(spark, rows):
    full = [(i, "t3_s", None, "u", b, None, "board", c, r, 1, 0, 0, None) for i, b, c, r in rows]
    return spark.createDataFrame(full, schemas.COMMENTS)


def test_ingest_and_volume_survive_restart(spark, workdir):
    src = os.path.join(workdir, "src")
    table = os.path.join(workdir, "table")
    vol = os.path.join(workdir, "vol")
    cp1, cp2 = os.path.join(workdir, "cp1"), os.path.join(workdir, "cp2")
    first = [("a", "x", 7200, 10), ("b", "y", 3600, 11), ("a", "x", 7200, 10)]
    second = [("a", "x2", 7200, 20), ("c", "z", 100, 21)]  # the last row is late: posted long before the others
    _rows(spark, first).coalesce(1).write.parquet(os.path.join(src, "chunk-00000"))
    for start in (lambda s: jobs.start_comment_ingest(s, table, cp1), lambda s: jobs.start_hourly_volume(s, vol, cp2)):
        start(jobs.comment_stream(spark, src)).awaitTermination()
    _rows(spark, second).coalesce(1).write.parquet(os.path.join(src, "chunk-00001"))
    for start in (lambda s: jobs.start_comment_ingest(s, table, cp1), lambda s: jobs.start_hourly_volume(s, vol, cp2)):
        start(jobs.comment_stream(spark, src)).awaitTermination()
    got = sorted((r.id, r.body, r.retrieved_on) for r in jobs.read_keyed_table(spark, table).collect())
    assert got == [("a", "x2", 20), ("b", "y", 11), ("c", "z", 21)]
    v = sorted((r.window_start.hour, r.comments) for r in jobs.hourly_volume(spark, vol).collect())
    assert v == [(0, 1), (1, 1), (2, 3)]


def test_running_rates_are_readable_after_every_batch_and_replay_safe(spark, workdir):
    src, table, cp = (os.path.join(workdir, d) for d in ("src", "rates", "cp"))

    def score(batch):
        return batch.select(F.substring("body", 1, 1).alias("key"), F.lit(1).alias("pos"), (F.col("id") == "a").cast("int").alias("neg"))

    def arrive(name, rows):
        _rows(spark, rows).coalesce(1).write.parquet(os.path.join(src, name))
        jobs.start_running_rates(jobs.comment_stream(spark, src), table, cp, "key", score).awaitTermination()
        return {r.key: (r.Positive, r.Negative) for r in jobs.running_rates(spark, table, "key").collect()}

    assert arrive("c0", [("a", "x", 0, 1), ("b", "x", 0, 1), ("c", "y", 0, 1)]) == {"x": (1.0, 0.5), "y": (1.0, 0.0)}
    after = arrive("c1", [("d", "x", 0, 1), ("e", "x", 0, 1), ("a", "z", 0, 1), ("f", None, 0, 1)])
    assert after == {"x": (1.0, 0.25), "y": (1.0, 0.0), "z": (1.0, 1.0), None: (1.0, 0.0)}
    # a batch that is written again, as after a failure, changes nothing
    spark.read.parquet(table).where("epoch = 1").coalesce(1).write.mode("append").parquet(table)
    assert {r.key: (r.Positive, r.Negative) for r in jobs.running_rates(spark, table, "key").collect()} == after


def test_a_batch_takes_all_waiting_files_up_to_its_bytes(spark, workdir):
    src = os.path.join(workdir, "src")
    for i in range(3):
        _rows(spark, [(f"c{i}", "x", 0, 1)]).coalesce(1).write.parquet(os.path.join(src, f"c{i}"))

    def batches(name, **limit):
        q = jobs.start_comment_ingest(jobs.comment_stream(spark, src, **limit), os.path.join(workdir, name), os.path.join(workdir, f"{name}-cp"))
        q.awaitTermination()
        assert {r.id for r in jobs.read_keyed_table(spark, os.path.join(workdir, name)).collect()} == {"c0", "c1", "c2"}
        return [p.numInputRows for p in q.recentProgress if p.numInputRows]

    assert batches("together") == [3]
    assert batches("apart", max_bytes_per_trigger=1) == [1, 1, 1]


def test_one_file_is_scored_by_all_cores(spark, workdir):
    src, table, cp = (os.path.join(workdir, d) for d in ("src", "rates", "cp"))
    rows = _rows(spark, [(f"c{i}", "x", 0, 1) for i in range(400)])
    rows.coalesce(1).write.parquet(src)
    tasks = []

    def score(batch):
        tasks.extend(r["count"] for r in batch.groupBy(F.spark_partition_id()).count().collect())
        return batch.select(F.col("body").alias("key"), F.lit(1).alias("pos"), F.lit(0).alias("neg"))

    jobs.start_running_rates(jobs.comment_stream(spark, src), table, cp, "key", score).awaitTermination()
    assert len(tasks) >= spark.sparkContext.defaultParallelism and sum(tasks) == 400
    assert [tuple(r) for r in jobs.running_rates(spark, table, "key").collect()] == [("x", 1.0, 0.0)]
