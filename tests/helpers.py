"""Comparison helpers for DataFrame results."""

from __future__ import annotations

import math

import duckdb


def duck_result(tables_dir: str, sql: str, tables: list[str]):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item"):
        v = v.item()
    return v


def assert_same_rows(spark_pdf, duck_pdf, keys: list[str], rel: float = 1e-9):
    cols = list(spark_pdf.columns)
    assert sorted(cols) == sorted(duck_pdf.columns), (cols, list(duck_pdf.columns))
    a = spark_pdf[cols].sort_values(keys).reset_index(drop=True)
    b = duck_pdf[cols].sort_values(keys).reset_index(drop=True)
    assert len(a) == len(b), (len(a), len(b))
    for i in range(len(a)):
        for c in cols:
            x, y = _norm(a.at[i, c]), _norm(b.at[i, c])
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (i, c, x, y)
                else:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-12), (i, c, x, y)
            else:
                assert x == y, (i, c, x, y)
