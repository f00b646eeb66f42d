"""Compare Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import defaultdict

import duckdb

TABLES = ("review_feed", "marketplace_feed", "feed_lines", "sentiment_lexicon")


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _split(row):
    exact, approx = [], []
    for v in row:
        v = _norm(v)
        if isinstance(v, float) and not math.isnan(v):
            exact.append("<f>")
            approx.append(v)
        else:
            exact.append(v)
    return tuple(exact), approx


def diff_rows(actual, expected, tol: float = 1e-9, limit: int = 5) -> list[str]:
    """Differences between two row multisets; floats match within ``tol``."""
    groups_a, groups_e = defaultdict(list), defaultdict(list)
    for r in actual:
        k, f = _split(r)
        groups_a[k].append(f)
    for r in expected:
        k, f = _split(r)
        groups_e[k].append(f)
    problems = []
    for k in set(groups_a) | set(groups_e):
        a, e = sorted(groups_a.get(k, [])), sorted(groups_e.get(k, []))
        if len(a) != len(e):
            problems.append(f"count {len(a)} != {len(e)} for {k}")
            continue
        for fa, fe in zip(a, e):
            if any(abs(x - y) > tol for x, y in zip(fa, fe)):
                problems.append(f"values {fa} != {fe} for {k}")
                break
        if len(problems) >= limit:
            break
    return problems
