"""Readers of the document tables and intermediate tables in shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.session import scratch_path

#: Keys that a join by frequency broadcasts.
FREQUENT_KEYS = 1000

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, text, lang, source, n_chars``, one row per document."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, quality, toxic`` for the labelled documents."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """``item_id, text``: the questions of evaluation sets, which do not grow with the documents."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def join_by_frequency(rows: DataFrame, keyed: DataFrame, key: str, times: str) -> DataFrame:
    """Join ``rows`` to a stored table with one row per ``key``, which counts them in ``times``.

    The most frequent keys, a fixed number of them, are broadcast, so their rows stay where
    they are; only those of other keys are shuffled.
    """
    top = F.broadcast(keyed.orderBy(F.desc(times), key).limit(FREQUENT_KEYS))
    return rows.join(top, key).unionByName(rows.join(top.select(key), key, "left_anti").join(keyed, key))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a table in the shared checkpoint folder and read it back.

    Later steps read the table, so neither a lost executor nor a second use
    repeats the work that led to it.  The shuffle files of that work are removed as
    soon as the table is written.
    """
    return _stored_at(df, scratch_path(df.sparkSession, name))


def _stored_at(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    before = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


class ScratchTables:
    """Stored tables that are needed only within a ``with`` block, which removes those it made at its end."""

    def __enter__(self) -> ScratchTables:
        self._made: list[tuple[SparkSession, str]] = []
        return self

    def stored(self, df: DataFrame, name: str) -> DataFrame:
        path = scratch_path(df.sparkSession, name)
        self._made.append((df.sparkSession, path))
        return _stored_at(df, path)

    def __exit__(self, *error: object) -> None:
        for spark, made in self._made:
            path = spark._jvm.org.apache.hadoop.fs.Path(made)
            path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
