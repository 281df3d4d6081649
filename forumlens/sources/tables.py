"""Reading the input tables with explicit schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from forumlens import schemas


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of comments, submissions, annotations or map_states, with its declared schema."""
    schema = schemas.BY_NAME.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin repartition only when the input has fewer partitions than the cluster has cores.

    Large inputs already arrive in many splits and pass through untouched; a
    small file stored as a single row group would otherwise be tokenized by a
    single task.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "comments"))


def submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "submissions")


def annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "annotations")


def map_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "map_states")


def register_views(spark: SparkSession, **frames: DataFrame) -> list[str]:
    """Expose DataFrames to ``spark.sql`` under the given names (a name can be rebound)."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    return sorted(frames)
