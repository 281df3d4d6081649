"""Compare a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import datetime as _dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("comments", "submissions", "annotations", "map_states")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist(), digits)
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, _dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def rows_of_spark(df, digits: int):
    cols = df.columns
    return cols, Counter(tuple(_norm(r[c], digits) for c in cols) for r in df.collect())


def rows_of_duck(con, sql: str, digits: int):
    rel = con.sql(sql)
    cols = rel.columns
    return cols, Counter(tuple(_norm(v, digits) for v in row) for row in rel.fetchall())


def compare(df, con, sql: str, digits: int = 12, ordered: bool = False) -> tuple[bool, str]:
    """Multiset equality of rows (values rounded to ``digits`` significant digits) and equal column names."""
    scols, srows = rows_of_spark(df, digits)
    dcols, drows = rows_of_duck(con, sql, digits)
    if [c.lower() for c in scols] != [c.lower() for c in dcols]:
        return False, f"columns differ: {scols} vs {dcols}"
    if srows != drows:
        only_s = list((srows - drows).items())[:3]
        only_d = list((drows - srows).items())[:3]
        return False, f"rows differ ({sum(srows.values())} vs {sum(drows.values())}): spark-only {only_s} duck-only {only_d}"
    return True, "ok"
