"""Every library query with reference SQL equals its DuckDB result on the sf0.01 and odd tables."""

import os

import pytest

from forumlens.plans import audit_queries, fact_queries, ingest_queries, purge_job, reference_sql, text_queries

from .oracle import compare, duck

MODULES = (text_queries, fact_queries, audit_queries, ingest_queries, purge_job)


def _query(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request, data_root):
    d = os.path.join(data_root, request.param)
    return d, duck(d)


@pytest.mark.parametrize("name", sorted(reference_sql.ALL))
def test_matches_reference_sql(spark, scale, name):
    data_dir, con = scale
    ok, msg = compare(_query(name)(spark, data_dir), con, reference_sql.ALL[name])
    assert ok, msg
