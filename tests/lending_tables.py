"""Helpers of the tests: table folders from TEST_DATA_DIR, DuckDB over the same tables, row comparison."""

from __future__ import annotations

import math
import os

import duckdb

from riskspark import schemas


def data_dir(sf: str = "sf0.001") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(base_dir: str, sql: str):
    """Run ``sql`` in DuckDB over the lending tables of ``base_dir`` registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in schemas.TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    try:
        import pandas as pd

        if v is pd.NaT or v is pd.NA or (isinstance(v, float) and math.isnan(v)):
            return None
    except Exception:
        pass
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except Exception:
            pass
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    try:
        import decimal

        if isinstance(v, decimal.Decimal):
            return float(v)
    except Exception:
        pass
    if hasattr(v, "date") and type(v).__name__ == "Timestamp":
        v = v.to_pydatetime()
    return v


def rows_of_spark(df, cols):
    return [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def rows_of_pandas(pdf, cols):
    return [tuple(_norm(v) for v in rec) for rec in pdf[cols].itertuples(index=False, name=None)]


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        n = 10 if len(str(a)) == 10 or len(str(b)) == 10 else 19
        return str(a)[:n] == str(b)[:n]
    return a == b


def assert_same_rows(spark_df, pdf, key, cols=None, tol=1e-6):
    """Spark rows equal DuckDB rows, matched on ``key`` columns, floats within ``tol``."""
    cols = cols or spark_df.columns
    got = rows_of_spark(spark_df, cols)
    exp = rows_of_pandas(pdf, cols)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    ki = [cols.index(k) for k in key]

    def sk(r):
        return tuple((r[i] is None, str(r[i])) for i in ki)

    got.sort(key=sk)
    exp.sort(key=sk)
    for g, e in zip(got, exp):
        assert all(_close(x, y, tol) for x, y in zip(g, e)), f"\n got {g}\n exp {e}"
