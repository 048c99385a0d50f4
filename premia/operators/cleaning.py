"""Projection, filtering and gap-filling operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def exclude_values(df: DataFrame, col: str, values: Sequence[str] = (), prefix_col: str | None = None,
                   prefixes: Sequence[str] = ()) -> DataFrame:
    """Drop rows whose ``col`` is in ``values`` or whose ``prefix_col`` starts with a prefix.

    Exact, case-sensitive comparison.  A NULL never excludes its row.
    """
    keep = F.lit(True)
    if values:
        keep = keep & ~F.coalesce(F.col(col).isin(list(values)), F.lit(False))
    if prefixes:
        target = F.col(prefix_col or col)
        hit = F.lit(False)
        for p in prefixes:
            hit = hit | F.coalesce(target.startswith(p), F.lit(False))
        keep = keep & ~hit
    return df.where(keep)


def drop_incomplete(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows missing any of ``cols``."""
    return df.na.drop("any", subset=list(cols))


def impute_constant(df: DataFrame, col: str, value) -> DataFrame:
    return df.withColumn(col, F.coalesce(F.col(col), F.lit(value)))


def impute_mean_lazy(df: DataFrame, col: str) -> DataFrame:
    """Fill ``col`` with its mean over ``df``, as a scalar subquery evaluated at run time.

    Keeps the plan lazy: the mean is one aggregate over the same input, not a
    value pulled to the driver while the plan is being built.
    """
    mean = df.select(F.avg(col)).scalar()
    return df.withColumn(col, F.coalesce(F.col(col), mean))


def mode_value(df: DataFrame, col: str) -> DataFrame:
    """One-row DataFrame with the commonest non-NULL value (smallest on ties)."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).count()
    best = counts.agg(F.min(F.struct((-F.col("count")).alias("neg"), F.col(col).alias("v"))).alias("b"))
    return best.select(F.col("b.v").alias(col))


def impute_mode_lazy(df: DataFrame, col: str) -> DataFrame:
    """Fill ``col`` with its commonest non-NULL value (exact comparison, smallest on ties)."""
    mode = mode_value(df, col).scalar()
    return df.withColumn(col, F.coalesce(F.col(col), mode))
