import bz2
import json
import os

import pytest

from forumlens import schemas
from forumlens.sources import ingest


def crawl(path, records):
    """A compressed crawl, made up for the test, whose last line is cut off."""
    with bz2.open(path, "wt") as out:
        out.write("\n".join([*map(json.dumps, records), '{"id": "cut']))


def test_comments_from_compressed_json(spark, workdir):
    path = os.path.join(workdir, "comments.json.bz2")
    crawl(path, [{"id": "a", "link_id": "t3_x", "body": "fine", "created_utc": 0, "retrieved_on": 1, "edited": False}, {"id": "b", "link_id": "x"}])
    raw = ingest.scan_json(spark, path, schemas.COMMENTS)
    table = ingest.run_comment_ingest(raw, os.path.join(workdir, "table"), os.path.join(workdir, "bad"))
    assert [(r.id, r.body, r.edited) for r in table.collect()] == [("a", "fine", None)]
    bad = {r.reason: r for r in spark.read.parquet(os.path.join(workdir, "bad")).collect()}
    assert set(bad) == {"unreadable_line", "link_id_malformed"} and bad["unreadable_line"].raw_line == '{"id": "cut'


def test_stories_from_compressed_json(spark, workdir):
    path = os.path.join(workdir, "stories.json.bz2")
    crawl(path, [{"id": "x", "title": "old", "retrieved_on": 1}, {"id": "x", "title": "new", "retrieved_on": 2}])
    raw = ingest.scan_json(spark, path, schemas.SUBMISSIONS)
    with pytest.raises(ValueError):
        ingest.run_submission_ingest(raw, os.path.join(workdir, "none"))
    table = ingest.run_submission_ingest(raw, os.path.join(workdir, "table"), os.path.join(workdir, "bad"))
    assert [(r.id, r.title) for r in table.collect()] == [("x", "new")]
    assert [r.raw_line for r in spark.read.parquet(os.path.join(workdir, "bad")).collect()] == ['{"id": "cut']
