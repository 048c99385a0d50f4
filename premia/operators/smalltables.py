"""Broadcast a derived table only after its size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Derived lookup tables (one row per segment, feature or bin) stay far below this.
MAX_BROADCAST_ROWS = 100_000


def small_or_none(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame | None:
    """A broadcast-hinted local copy of ``df`` when it has at most ``max_rows`` rows, else None.

    Runs ``df`` once (it is expected to be an aggregate).  The caller joins
    against the returned copy, or falls back to a plain shuffle join on None.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return None
    return F.broadcast(df.sparkSession.createDataFrame(rows, df.schema))


def checked_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` as a broadcast local table when small, otherwise ``df`` itself (shuffle join)."""
    small = small_or_none(df, max_rows)
    return df if small is None else small


def null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]):
    """Join condition matching NULL keys to NULL keys."""
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    return cond


def join_null_safe(left: DataFrame, right: DataFrame, cols: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``cols`` where NULL keys match; output keeps the left key columns once."""
    if not cols:
        raise ValueError("join_null_safe needs at least one key column")
    r = right.select(*[F.col(c).alias(f"__k_{c}") for c in cols], *[c for c in right.columns if c not in cols])
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(r[f"__k_{c}"])
        cond = e if cond is None else cond & e
    return left.join(r, cond, how).drop(*[f"__k_{c}" for c in cols])
