"""Hand labels: well-formedness, one-vs-rest targets and the labelled training rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlens.functions.text import with_grams
from forumlens.operators.joins import join_labels

WELL_FORMED = ("1", "0", "-1")


def clean_label(raw: Column | str) -> Column:
    """The label as an integer when, trimmed of spaces, it is exactly 1, 0 or -1; else NULL."""
    t = F.trim(F.col(raw) if isinstance(raw, str) else raw)
    return F.when(t.isin(list(WELL_FORMED)), t.cast("int"))


def one_vs_rest(df: DataFrame, raw_col: str = "raw_label") -> DataFrame:
    """Add ``positive`` (label 1) and ``negative`` (label -1) 0/1 targets; anything else gives 0, 0."""
    t = F.trim(F.col(raw_col))
    return df.withColumn("positive", F.coalesce((t == "1").cast("int"), F.lit(0))).withColumn(
        "negative", F.coalesce((t == "-1").cast("int"), F.lit(0))
    )


def labelled_rows(annotations: DataFrame, comments: DataFrame, with_text: bool = True, carry: Sequence[str] = ()) -> DataFrame:
    """Every (label row, comment row) pair of the same id: ``id, raw_label`` (+ ``grams``).

    No quote or sarcasm filter applies to training rows.  NULL bodies give [].
    ``carry`` names further columns of either table to keep.
    """
    from_labels = [c for c in carry if c in annotations.columns]
    labels = annotations.select("comment_id", F.col("label").alias("raw_label"), *from_labels)
    c = comments.select("id", *(["body"] if with_text else []), *[c for c in carry if c not in from_labels])
    j = join_labels(c, labels).select("id", "raw_label", *carry, *(["body"] if with_text else []))
    return with_grams(j).drop("body") if with_text else j


def labelled_comment_rows(annotations: DataFrame, comments: DataFrame) -> DataFrame:
    """``id, retrieved_on, body`` of every comment row that has a label (copies kept).

    A semi-join on the labelled ids (broadcast when small) filters the scan,
    so only labelled comments move on.
    """
    from forumlens.operators.joins import fits_broadcast

    ids = annotations.select(F.col("comment_id").alias("id")).distinct()
    ids = F.broadcast(ids) if fits_broadcast(ids) else ids
    return comments.select("id", "retrieved_on", "body").join(ids, "id", "left_semi")
