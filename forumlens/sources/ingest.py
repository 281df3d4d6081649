"""Ingesting crawled records and hand labels into clean tables.

* Comments: explicit schema, rows without a usable story link quarantined with
  a reason, latest crawl per id, table partitioned by posting day.
* Stories: explicit schema, latest crawl per id.
* Crawled lines without a readable id are quarantined with their whole text.
* Labels: read by column position as text; well-formed labels (trimmed text
  exactly 1, 0 or -1) kept as integers, the rest quarantined with the raw row.

Outputs fail when they exist; ``mode="overwrite"`` makes a rerun replace them
instead of appending.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from forumlens import schemas
from forumlens.functions.scalar import epoch_to_day
from forumlens.operators.dedup import latest_copy
from forumlens.operators.labels import clean_label


#: Column of scanned JSON with the text of each line that does not fit the schema.
RAW_LINE = "raw_line"


def scan_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """JSON-lines files (any Hadoop codec, e.g. ``.bz2``, chosen by extension) with an explicit schema.

    ``raw_line`` keeps the text of a line that does not fit.  Where only a field has another type
    (``"edited": false``), that field is NULL and the others are read.
    """
    with_line = StructType([*schema.fields, StructField(RAW_LINE, StringType())])
    return spark.read.schema(with_line).option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", RAW_LINE).json(path)


def unreadable() -> F.Column:
    """Whether a scanned line gave no record: it did not fit the schema and has no id."""
    return F.col(RAW_LINE).isNotNull() & F.col("id").isNull()


def scan_label_csv(spark: SparkSession, path: str) -> DataFrame:
    """A header-less label CSV read as text columns ``_c0, _c1, ...`` (nothing inferred)."""
    return spark.read.option("header", "false").option("inferSchema", "false").csv(path)


def link_problem(link_id) -> F.Column:
    """Why a link id cannot reach a story: 'link_id_null', 'link_id_malformed', or NULL when usable."""
    c = F.col(link_id) if isinstance(link_id, str) else link_id
    return F.when(c.isNull(), F.lit("link_id_null")).when(~c.startswith("t3_") | (F.length(c) < 4), F.lit("link_id_malformed"))


def clean_comments(raw: DataFrame, tz: str = "UTC") -> tuple[DataFrame, DataFrame]:
    """(latest valid comment per id with ``day``, quarantined rows with ``reason``)."""
    reason = link_problem("link_id")
    if RAW_LINE in raw.columns:
        reason = F.when(unreadable(), F.lit("unreadable_line")).otherwise(reason)
    tagged = raw.withColumn("__reason", reason)
    quarantine = tagged.where(F.col("__reason").isNotNull()).withColumnRenamed("__reason", "reason")
    valid = tagged.where(F.col("__reason").isNull()).drop("__reason", RAW_LINE)
    latest = latest_copy(valid, "id", "retrieved_on").withColumn("day", epoch_to_day("created_utc", tz))
    return latest, quarantine


def run_comment_ingest(raw: DataFrame, table_path: str, quarantine_path: str, tz: str = "UTC", mode: str = "error") -> DataFrame:
    """Write the day-partitioned comments table and the quarantine; returns the table as written.

    Rows are range-partitioned on (day, id) before the write, so each task
    writes one contiguous slice: a busy day is split over several files and
    no task opens a file per day.
    """
    line = [c for c in raw.columns if c == RAW_LINE]
    latest, quarantine = clean_comments(raw.select(*schemas.COMMENTS.fieldNames(), *line), tz)
    quarantine.write.mode(mode).parquet(quarantine_path)
    latest.repartitionByRange("day", "id").write.mode(mode).partitionBy("day").parquet(table_path)
    spark = raw.sparkSession
    return spark.read.parquet(table_path).select(*schemas.COMMENTS.fieldNames(), "day")


def run_submission_ingest(raw: DataFrame, table_path: str, quarantine_path: str | None = None, mode: str = "error") -> DataFrame:
    """Write the latest crawl of each story; returns the table as written.

    Scanned JSON needs a ``quarantine_path`` for its unreadable lines.
    """
    if RAW_LINE in raw.columns:
        if quarantine_path is None:
            raise ValueError("scanned JSON needs a quarantine_path for unreadable lines")
        raw.where(unreadable()).withColumn("reason", F.lit("unreadable_line")).write.mode(mode).parquet(quarantine_path)
        raw = raw.where(~unreadable())
    latest_copy(raw.select(*schemas.SUBMISSIONS.fieldNames()), "id", "retrieved_on").write.mode(mode).parquet(table_path)
    return raw.sparkSession.read.parquet(table_path)


def labels_by_position(raw: DataFrame, id_pos: int = 0, label_pos: int = 3) -> DataFrame:
    """All columns as text, plus ``comment_id`` and ``raw_label`` picked by position."""
    cols = raw.columns
    text = raw.select(*[F.col(c).cast("string").alias(f"_c{i}") for i, c in enumerate(cols)])
    return text.withColumn("comment_id", F.col(f"_c{id_pos}")).withColumn("raw_label", F.col(f"_c{label_pos}"))


def run_annotation_ingest(
    raw: DataFrame, table_path: str, quarantine_path: str, id_pos: int = 0, label_pos: int = 3, mode: str = "error"
) -> DataFrame:
    """Write ``comment_id, label INT`` for well-formed labels and quarantine the rest with the raw row."""
    rows = labels_by_position(raw, id_pos, label_pos).withColumn("label", clean_label("raw_label"))
    raw_cols = [c for c in rows.columns if c.startswith("_c")]
    bad = rows.where(F.col("label").isNull()).select(*raw_cols, F.lit("malformed_label").alias("reason"))
    bad.write.mode(mode).parquet(quarantine_path)
    rows.where(F.col("label").isNotNull()).select("comment_id", "label").write.mode(mode).parquet(table_path)
    return raw.sparkSession.read.parquet(table_path)
