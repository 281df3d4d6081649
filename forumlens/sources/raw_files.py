"""Loading raw crawl files as they are: every record into a clean table, every broken line kept in full.

Unlike the ingest of :mod:`forumlens.sources.ingest`, which keeps the latest valid crawl of
each record, nothing is judged or folded here; repeated records stay repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from forumlens import schemas
from forumlens.sources.ingest import RAW_LINE, scan_json, unreadable
from forumlens.sources.tables import register_views

#: Partition column of a loaded JSON folder and its two values.
STATE, CLEAN, BROKEN = "line_state", "clean", "broken"


def load_json_lines(spark: SparkSession, path: str, schema: StructType, out: str, mode: str = "error") -> tuple[DataFrame, DataFrame]:
    """Load JSON lines into the folder ``out``; returns the clean table and the broken lines (``raw_line``).

    Both are partitions of one Parquet table, so compressed input, whose decoding is the
    dearest part, is read once.  Empty input gives two empty tables.
    """
    scanned = scan_json(spark, path, schema)
    scanned.withColumn(STATE, F.when(unreadable(), BROKEN).otherwise(CLEAN)).write.mode(mode).partitionBy(STATE).parquet(out)
    stored = StructType([*schema.fields, StructField(RAW_LINE, StringType()), StructField(STATE, StringType())])
    loaded = spark.read.schema(stored).parquet(out)
    return loaded.where(F.col(STATE) == CLEAN).select(*schema.fieldNames()), loaded.where(F.col(STATE) == BROKEN).select(RAW_LINE)


def load_csv_by_position(
    spark: SparkSession, path: str, schema: StructType, out: str, line_separator: str | None = None, mode: str = "error"
) -> DataFrame:
    """Load a CSV without a header, its columns named by position and all text, into the table ``out``.

    Quotes are escaped by doubling and quoted values may hold line breaks, so a file is one
    task's work; spread large inputs over several files.  CSV does not tell NULL from empty
    text: both come back as NULL.  With values that hold other line breaks than the file
    itself, name the file's ``line_separator``.
    """
    reader = spark.read.schema(schema).option("header", "false").option("multiLine", "true").option("escape", '"')
    if line_separator is not None:
        reader = reader.option("lineSep", line_separator)
    records = reader.csv(path)
    records.select([F.nullif(F.col(c), F.lit("")).alias(c) for c in records.columns]).write.mode(mode).parquet(out)
    return spark.read.schema(schema).parquet(out)


def load_raw_files(
    spark: SparkSession, comments: str, submissions: str, labels: str, out: str, line_separator: str | None = None, mode: str = "error"
) -> DataFrame:
    """Load the three raw inputs into ``comments``, ``submissions`` and ``annotations`` under ``out``.

    ``spark.sql`` knows the clean tables by the same names from then on.

    Returns one row per record or broken line: ``source, id, text, created_utc, bad_line``.
    ``text`` is the body, the title or the label.  A broken line has only its source and
    its full text, as ``bad_line``.
    """
    rows, views = [], {}
    for name, path, text in (("comments", comments, "body"), ("submissions", submissions, "title")):
        clean, broken = load_json_lines(spark, path, schemas.BY_NAME[name], f"{out}/{name}", mode)
        views[name] = clean
        rows.append(clean.select(F.lit(name).alias("source"), "id", F.col(text).alias("text"), "created_utc", F.lit(None).cast("string").alias("bad_line")))
        rows.append(broken.select(F.lit(name).alias("source"), F.col(RAW_LINE).alias("bad_line")))
    views["annotations"] = marked = load_csv_by_position(spark, labels, schemas.ANNOTATIONS, f"{out}/annotations", line_separator, mode)
    rows.append(marked.select(F.lit("annotations").alias("source"), F.col("comment_id").alias("id"), F.col("label").alias("text")))
    register_views(spark, **views)
    summary = rows[0]
    for more in rows[1:]:
        summary = summary.unionByName(more, allowMissingColumns=True)
    return summary
