"""Comparing a Spark result with reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.9e}")
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def normalized_rows(rows, columns) -> list[tuple]:
    out = [tuple(_norm(r[c]) for c in columns) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def mismatches(spark_df, sql: str, con) -> list[str]:
    """Differences between the Spark result and the SQL result (empty when they agree)."""
    cols = spark_df.columns
    got = normalized_rows([r.asDict() for r in spark_df.collect()], cols)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    want = normalized_rows([dict(zip(names, r)) for r in cur.fetchall()], cols)
    problems = []
    if len(got) != len(want):
        problems.append(f"row count {len(got)} != {len(want)}")
    for a, b in zip(got, want):
        if a != b:
            for x, y, c in zip(a, b, cols):
                if x != y and not (isinstance(x, float) and isinstance(y, float)
                                   and math.isclose(x, y, rel_tol=1e-6, abs_tol=1e-6)):
                    problems.append(f"{c}: {x!r} != {y!r} in {a} vs {b}")
                    break
        if len(problems) > 3:
            break
    return problems
