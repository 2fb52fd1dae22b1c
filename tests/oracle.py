"""Compare a Spark job with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["click_log", "user_profile", "user_flag", "model_scores", "feature_scores"]


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 5)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def assert_same_rows(spark_df, tables_dir: str, sql: str, tol: float = 2e-6):
    cols, expected = duckdb_rows(tables_dir, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(expected), f"rows: spark {len(got)} vs sql {len(expected)}"
    got_sorted, exp_sorted = (sorted(rows, key=lambda r: _key([_norm(v) for v in r])) for rows in (got, expected))
    for g, e in zip(got_sorted, exp_sorted):
        for a, b in zip(g, e):
            a, b = (v.item() if hasattr(v, "item") else v for v in (a, b))
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None, (g, e)
                assert abs(float(a) - float(b)) <= tol * max(1.0, abs(float(b))), (g, e)
            else:
                assert a == b, (g, e)
