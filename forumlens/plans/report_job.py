"""The reporting job: scored facts in, seven headed CSV report folders out."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.operators import aggregates
from forumlens.sources.reports import read_report_csv, write_report_csv

# Report folder name -> (schema of the written file).
REPORTS = {
    "rates_by_title": "title STRING, Positive DOUBLE, Negative DOUBLE",
    "rates_by_day": "date DATE, Positive DOUBLE, Negative DOUBLE",
    "rates_by_state": "state STRING, Positive DOUBLE, Negative DOUBLE",
    "rates_by_comment_score": "comment_score BIGINT, Positive DOUBLE, Negative DOUBLE",
    "rates_by_story_score": "submission_score BIGINT, Positive DOUBLE, Negative DOUBLE",
    "top_positive_titles": "title STRING, Positive DOUBLE, Negative DOUBLE",
    "top_negative_titles": "title STRING, Positive DOUBLE, Negative DOUBLE",
}


def run_report_job(scored_facts: DataFrame, out_dir: str, mode: str = "error", top_k: int = 10) -> DataFrame:
    """Write the seven reports under ``out_dir``; returns ``report, rows`` (data rows written).

    The scored facts are written once as a Parquet table under ``out_dir`` and
    every report reads that table, so the corpus is tokenized and scored a
    single time and the reports survive the loss of the executors that scored
    it.  Top-k lists read the written title report instead of aggregating
    again.  Existing folders make the job fail unless ``mode`` says otherwise.
    """
    spark = scored_facts.sparkSession
    facts_path = os.path.join(out_dir, "scored_facts")
    scored_facts.select("title", "state", "day", "comment_score", "story_score", "pos", "neg").write.mode(mode).parquet(facts_path)
    facts = spark.read.parquet(facts_path)

    def path(name: str) -> str:
        return os.path.join(out_dir, name)

    write_report_csv(aggregates.rates_by_title(facts), path("rates_by_title"), mode, single_file=False)
    write_report_csv(aggregates.rates_by_day(facts), path("rates_by_day"), mode)
    write_report_csv(aggregates.rates_by_state(facts), path("rates_by_state"), mode)
    write_report_csv(aggregates.rates_by_comment_score(facts), path("rates_by_comment_score"), mode)
    write_report_csv(aggregates.rates_by_story_score(facts), path("rates_by_story_score"), mode)
    titles = read_report_csv(spark, path("rates_by_title"), REPORTS["rates_by_title"])
    write_report_csv(aggregates.top_positive(titles, top_k), path("top_positive_titles"), mode)
    write_report_csv(aggregates.top_negative(titles, top_k), path("top_negative_titles"), mode)

    counts = None
    for name, schema in REPORTS.items():
        c = read_report_csv(spark, path(name), schema).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("report"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    return counts
