"""Run a job and its reference SQL over the same tables and compare results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ("cards", "card_history", "batches", "fraud_cards", "warehouse_ranges", "requests", "request_ranges",
          "request_history", "activations", "activation_cards", "activation_results", "range_submissions")


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def duck_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def compare(spark_df, base_dir: str, sql: str) -> str | None:
    """None when equal as multisets, else a short description of the difference."""
    cols = spark_df.columns
    got = Counter(tuple(_norm(v) for v in row) for row in spark_df.collect())
    dcols, drows = duck_rows(base_dir, sql)
    missing = [c for c in cols if c not in dcols]
    if missing:
        return f"reference SQL lacks columns {missing}"
    idx = [dcols.index(c) for c in cols]
    want = Counter(tuple(_norm(r[i]) for i in idx) for r in drows)
    if got == want:
        return None
    extra = list((got - want).elements())[:5]
    lost = list((want - got).elements())[:5]
    return (f"{sum(got.values())} rows vs {sum(want.values())} expected; "
            f"unexpected {extra}; missing {lost}")
