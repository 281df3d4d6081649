"""SQL-callable forms of the per-row functions, as SQL functions with native bodies.

``CREATE TEMPORARY FUNCTION ... RETURN <expression>`` keeps every call inside
the JVM, unlike a registered Python UDF.  The bodies use the same patterns as
the Column forms in :mod:`forumlens.functions.text` and
:mod:`forumlens.functions.scalar`.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import SparkSession

from forumlens.functions import text
from forumlens.operators.facts import NEGATIVE_THRESHOLD, POSITIVE_THRESHOLD


def sql_str(s: str) -> str:
    """A Spark SQL string literal for ``s`` (backslash escapes)."""
    out = s.replace("\\", "\\\\").replace("'", "\\'").replace("\n", "\\n").replace("\t", "\\t").replace("\r", "\\r")
    return f"'{out}'"


def _marked_sql(arg: str) -> str:
    t = f"regexp_replace(lower(coalesce({arg}, '')), {sql_str(text.URL_PATTERN)}, '')"
    t = f"concat(' ', translate({t}, {sql_str(chr(10) + chr(9))}, '  '))"
    t = f"regexp_replace({t}, {sql_str(text._LEADING)}, ' ')"
    t = f"regexp_replace({t}, {sql_str(text._TRAILING_END)}, {sql_str(chr(10))})"
    return f"regexp_replace({t}, {sql_str(text._TRAILING)}, '')"


def clauses_sql(arg: str) -> str:
    """SQL expression of :func:`forumlens.functions.text.split_clauses`."""
    m = _marked_sql(arg)
    return f"filter(transform(split({m}, {sql_str(chr(10))}), c -> filter(split(c, ' '), w -> w <> '')), c -> size(c) > 0)"


def ngrams_sql(clauses: str) -> str:
    """SQL expression of the unigram + bigram + trigram list of a clause array."""
    uni = f"flatten({clauses})"
    bi = f"flatten(transform({clauses}, c -> transform(slice(c, 1, size(c) - 1), (x, i) -> concat(x, '_', c[i + 1]))))"
    tri = (
        f"flatten(transform({clauses}, c -> transform(slice(c, 1, greatest(size(c) - 2, 0)), "
        f"(x, i) -> concat(x, '_', c[i + 1], '_', c[i + 2]))))"
    )
    return f"concat({uni}, {bi}, {tri})"


def register_sql_functions(
    spark: SparkSession,
    states: Iterable[str],
    pos_threshold: float = POSITIVE_THRESHOLD,
    neg_threshold: float = NEGATIVE_THRESHOLD,
) -> list[str]:
    """Register ``sanitize``, ``isStates``, ``cutId``, ``isPos`` and ``isNeg`` for this session.

    ``states`` are the exact names ``isStates`` accepts.
    """
    names = ", ".join(sql_str(s) for s in sorted(set(states)))
    in_list = f"flair IN ({names})" if names else "false"
    ddl = [
        "CREATE OR REPLACE TEMPORARY FUNCTION forumlens_clauses(t STRING) RETURNS ARRAY<ARRAY<STRING>> "
        f"RETURN {clauses_sql('t')}",
        "CREATE OR REPLACE TEMPORARY FUNCTION forumlens_ngrams(cl ARRAY<ARRAY<STRING>>) RETURNS ARRAY<STRING> "
        f"RETURN {ngrams_sql('cl')}",
        "CREATE OR REPLACE TEMPORARY FUNCTION sanitize(t STRING) RETURNS ARRAY<STRING> RETURN forumlens_ngrams(forumlens_clauses(t))",
        f"CREATE OR REPLACE TEMPORARY FUNCTION isStates(flair STRING) RETURNS STRING RETURN CASE WHEN {in_list} THEN flair ELSE '' END",
        "CREATE OR REPLACE TEMPORARY FUNCTION cutId(link_id STRING) RETURNS STRING RETURN substring(link_id, 4)",
        f"CREATE OR REPLACE TEMPORARY FUNCTION isPos(p DOUBLE) RETURNS INT RETURN CASE WHEN p > {float(pos_threshold)!r} THEN 1 ELSE 0 END",
        f"CREATE OR REPLACE TEMPORARY FUNCTION isNeg(p DOUBLE) RETURNS INT RETURN CASE WHEN p > {float(neg_threshold)!r} THEN 1 ELSE 0 END",
    ]
    for stmt in ddl:
        spark.sql(stmt)
    return ["sanitize", "isStates", "cutId", "isPos", "isNeg"]
