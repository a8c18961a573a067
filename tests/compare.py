"""Comparison of a Spark result with reference SQL run by DuckDB over the same tables."""

import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = ["ft_posting_f", "ft_balance_f", "md_account_d", "md_currency_d", "md_exchange_rate_d",
          "md_ledger_account_s", "stored_turnover", "stored_balance", "extract_lines", "interest_rates"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return str(v)[:10] if len(str(v)) >= 10 and str(v)[4] == "-" else str(v)
    return v


def close(a, b, rel=1e-13, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def rows(df: pd.DataFrame, keys: list[str]) -> dict:
    out = {}
    for rec in df.to_dict("records"):
        k = tuple(_norm(rec[c]) for c in keys)
        out.setdefault(k, []).append({c: _norm(v) for c, v in rec.items()})
    return out


def assert_same(spark_df, con, sql: str, keys: list[str], rel=1e-13, abs_tol=1e-6) -> int:
    got = spark_df.toPandas()
    exp = con.execute(sql).fetchdf()
    assert sorted(got.columns) == sorted(exp.columns), (list(got.columns), list(exp.columns))
    g, e = rows(got, keys), rows(exp, keys)
    missing = set(e) - set(g)
    extra = set(g) - set(e)
    assert not missing and not extra, f"missing {list(missing)[:5]} extra {list(extra)[:5]}"
    bad = []
    for k, ev in e.items():
        gv = g[k]
        assert len(gv) == len(ev), (k, gv, ev)
        for x, y in zip(sorted(gv, key=str), sorted(ev, key=str)):
            for c in exp.columns:
                if not close(x[c], y[c], rel, abs_tol):
                    bad.append((k, c, x[c], y[c]))
    assert not bad, bad[:10]
    return len(got)
