"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import glob
import math
import os
from collections import Counter

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def sql_rows(folder: str, sql: str):
    con = duck(folder)
    return [tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()]


def _close(a, b) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-7, abs_tol=1e-9):
                return False
        elif isinstance(x, tuple) and isinstance(y, tuple):
            if not _close(x, y):
                return False
        elif x != y:
            return False
    return True


def _pair_off(missing: Counter, extra: Counter) -> None:
    """Removes pairs of rows that differ only by float rounding."""
    for m in list(missing.elements()):
        for e in list(extra):
            if extra[e] and _close(m, e):
                missing[m] -= 1
                extra[e] -= 1
                break
    missing += Counter()
    extra += Counter()
    for c in (missing, extra):
        for k in [k for k, v in c.items() if v <= 0]:
            del c[k]


def assert_same_rows(df, folder: str, sql: str, drop=()):
    got = Counter(rows_of(df, drop))
    want = Counter(sql_rows(folder, sql))
    missing = want - got
    extra = got - want
    if missing and extra and sum(missing.values()) < 5000:
        _pair_off(missing, extra)
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}")
