"""Command line: ingest, train, score and report.

    python -m forumlens.cli ingest --comments JSON --submissions JSON --labels CSV --out DIR
    python -m forumlens.cli train  --data DIR --model DIR
    python -m forumlens.cli score  --data DIR --model DIR --out DIR
    python -m forumlens.cli report --facts DIR --out DIR

``--data`` is a folder holding comments.parquet, submissions.parquet,
annotations.parquet and map_states.parquet.  Outputs fail when they exist
unless ``--overwrite`` is given.  The master, memory and shuffle settings come
from spark-submit or the cluster defaults.
"""

from __future__ import annotations

import argparse

from forumlens import schemas
from forumlens.plans import report_job, scoring_job, training_job
from forumlens.session import build_session
from forumlens.sources import ingest


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(prog="forumlens")
    sub = ap.add_subparsers(dest="cmd", required=True)
    i = sub.add_parser("ingest", help="turn crawled JSON lines and a label CSV into clean tables and a quarantine")
    for name in ("comments", "submissions", "labels", "out"):
        i.add_argument(f"--{name}", required=True)
    t = sub.add_parser("train", help="fit the vocabulary and both classifiers, save one pipeline")
    t.add_argument("--data", required=True)
    t.add_argument("--model", required=True)
    t.add_argument("--min-df", type=int, default=10)
    t.add_argument("--reg", type=float, nargs="+", default=[1.0])
    s = sub.add_parser("score", help="score every kept comment with a saved pipeline, write flagged facts")
    s.add_argument("--data", required=True)
    s.add_argument("--model", required=True)
    s.add_argument("--out", required=True)
    s.add_argument("--pos-threshold", type=float, default=0.2)
    s.add_argument("--neg-threshold", type=float, default=0.25)
    r = sub.add_parser("report", help="write the seven rate reports from scored facts")
    r.add_argument("--facts", required=True)
    r.add_argument("--out", required=True)
    for p in (i, t, s, r):
        p.add_argument("--overwrite", action="store_true")
    a = ap.parse_args(argv)
    spark = build_session()
    if a.cmd == "ingest":
        mode = "overwrite" if a.overwrite else "error"
        comments = ingest.scan_json(spark, a.comments, schemas.COMMENTS)
        ingest.run_comment_ingest(comments, f"{a.out}/comments.parquet", f"{a.out}/quarantine/comments", mode=mode)
        stories = ingest.scan_json(spark, a.submissions, schemas.SUBMISSIONS)
        ingest.run_submission_ingest(stories, f"{a.out}/submissions.parquet", f"{a.out}/quarantine/submissions", mode=mode)
        labels = ingest.scan_label_csv(spark, a.labels)
        ingest.run_annotation_ingest(labels, f"{a.out}/annotations.parquet", f"{a.out}/quarantine/annotations", mode=mode)
    elif a.cmd == "train":
        training_job.run_training_job(spark, a.data, a.model, a.overwrite, min_df=a.min_df, reg_grid=a.reg).show(truncate=False)
    elif a.cmd == "score":
        mode = "overwrite" if a.overwrite else "error"
        scoring_job.run_scoring_job(spark, a.data, a.model, a.out, mode, a.pos_threshold, a.neg_threshold)
    else:
        mode = "overwrite" if a.overwrite else "error"
        report_job.run_report_job(spark.read.parquet(a.facts), a.out, mode).show(truncate=False)


if __name__ == "__main__":
    main()
