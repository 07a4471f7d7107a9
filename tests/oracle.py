"""Compare a DataFrame with reference SQL run by DuckDB over a folder of Parquet tables."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter

import duckdb


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v) or math.isinf(v):
            return str(v)
        return 0.0 if v == 0 else float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)) or hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def run_sql(sql: str, tables_dir: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def assert_matches_sql(df, sql: str, tables_dir: str, digits: int = 9):
    cols, expected = run_sql(sql, tables_dir)
    assert list(df.columns) == cols
    want = Counter(tuple(_norm(v, digits) for v in r) for r in expected)
    got = Counter(tuple(_norm(v, digits) for v in r) for r in df.collect())
    assert got == want, f"missing {list((want - got).items())[:3]} extra {list((got - want).items())[:3]}"
