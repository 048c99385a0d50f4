"""Shared test helpers: data folders and comparison against equivalent DuckDB SQL."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["policy_renewals", "contracts_legacy", "contracts_current", "quote_requests"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.date() if v.hour == v.minute == v.second == 0 else v.to_pydatetime()
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(type(v)), round(v, 6) if isinstance(v, float) else v) for v in row)


def same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-6) -> None:
    """Assert two frames hold the same multiset of rows (columns matched by name)."""
    cols = list(expected.columns)
    assert sorted(actual.columns) == sorted(cols), (list(actual.columns), cols)
    a, e = sorted(_rows(actual, cols), key=_key), sorted(_rows(expected, cols), key=_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        for c, x, y in zip(cols, ra, re_):
            if isinstance(x, float) or isinstance(y, float):
                if x is None and y is None:
                    continue
                assert x is not None and y is not None, (c, ra, re_)
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (c, ra, re_)
            else:
                assert x == y, (c, ra, re_)


def spark_pdf(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([tuple(r) for r in rows], columns=df.columns, dtype=object)
