"""Report CSV folders: headed, quote-safe writes and typed read-back.

Quotes are escaped by doubling, whitespace is never trimmed, NULL is written
as ``\\N`` (so an empty string stays empty) and reads accept quoted newlines, so titles with commas, quotes, newlines, edge spaces and
non-ASCII text come back unchanged; doubles are written in their shortest
round-tripping form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    # NULL is written as \N so that an empty string (written "") reads back as '' and not as NULL.
    "nullValue": "\\N",
}


def write_report_csv(df: DataFrame, path: str, mode: str = "error", single_file: bool = True) -> None:
    """Write ``df`` as a headed CSV folder; fails by default when ``path`` exists.

    ``single_file`` moves the (small) result to one task after it is computed
    in parallel; large reports keep their partitions, one headed part each.
    """
    out = df.repartition(1) if single_file else df
    out.write.mode(mode).options(**_CSV_OPTIONS).csv(path)


def read_report_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a report folder back with an explicit schema (no inference)."""
    return spark.read.schema(schema).options(**_CSV_OPTIONS).option("multiLine", "true").option("mode", "FAILFAST").csv(path)
