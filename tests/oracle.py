"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (pd.Timestamp,)):
        return v.to_pydatetime().replace(tzinfo=None).isoformat()
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day).isoformat()
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is not None else "", v if v is not None else 0)
                 for v in row)


def _close(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str] | None = None,
                rel: float = 1e-9, abs_: float = 1e-9) -> None:
    cols = list(actual.columns)
    assert sorted(cols) == sorted(expected.columns), (cols, list(expected.columns))
    sort_cols = key or cols
    a = rows_of(actual, sort_cols + [c for c in cols if c not in sort_cols])
    e = rows_of(expected, sort_cols + [c for c in cols if c not in sort_cols])
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    if key:
        a.sort(key=lambda r: _key(r[: len(key)]))
        e.sort(key=lambda r: _key(r[: len(key)]))
    else:
        a.sort(key=_key)
        e.sort(key=_key)
    names = sort_cols + [c for c in cols if c not in sort_cols]
    bad = []
    for ra, re_ in zip(a, e):
        for n, x, y in zip(names, ra, re_):
            if not _close(x, y, rel, abs_):
                bad.append((n, ra[: len(key or [])], x, y))
    assert not bad, f"{len(bad)} mismatches, first: {bad[:5]}"


def assert_matches_sql(df, data_dir: str, sql: str, key: list[str] | None = None,
                       rel: float = 1e-9, abs_: float = 1e-9) -> pd.DataFrame:
    actual = df.toPandas()
    expected = duck(data_dir, sql)
    assert_same(actual, expected, key=key, rel=rel, abs_=abs_)
    return actual
