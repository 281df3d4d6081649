"""A folder of saved models in versions: publishing a model never touches the files of an earlier one."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from forumlens.operators.model import load_pipeline, save_pipeline

_VERSIONS = "name string, version long, path string"


def current_version(spark: SparkSession, store: str, name: str) -> tuple[int, str | None]:
    """Version and path of the model that was published last under ``name``; (0, None) when there is none."""
    try:
        versions = spark.read.schema(_VERSIONS).parquet(f"{store}/versions")
    except AnalysisException:
        return 0, None
    last = versions.where(F.col("name") == name).agg(F.max("version").alias("version"), F.max_by("path", "version").alias("path")).first()
    return last["version"] or 0, last["path"]


def load_current(spark: SparkSession, store: str, name: str) -> PipelineModel | None:
    _, path = current_version(spark, store, name)
    return None if path is None else load_pipeline(path, spark)


def publish(spark: SparkSession, store: str, name: str, model: PipelineModel) -> int:
    """Save ``model`` and then make it the current one, so readers never meet a half-written model; returns its version.

    One job at a time may publish under a name.
    """
    version = current_version(spark, store, name)[0] + 1
    path = f"{store}/{name}/version-{version}"
    save_pipeline(model, path)
    spark.createDataFrame([(name, version, path)], _VERSIONS).coalesce(1).write.mode("append").parquet(f"{store}/versions")
    return version
