"""Accuracy metrics of scored rows (a label column and a prediction column).

All metrics of a scope come out of one aggregation, so slicing by segment or
adding the pooled 'All' row never scores or scans the rows twice.  Relative
error divides by the signed label: a zero label is always a miss and a
negative label always a hit, and every row stays in the denominator.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

THRESHOLDS = list(range(10, 101, 10))


def rel_error(y: Column, p: Column) -> Column:
    return F.try_divide(F.abs(y - p), y)


def row_errors(scored: DataFrame, y: str = "y", p: str = "p") -> DataFrame:
    """Adds abs_error and rel_error (NULL when the label is 0)."""
    return scored.withColumn("abs_error", F.abs(F.col(y) - F.col(p))).withColumn(
        "rel_error", rel_error(F.col(y), F.col(p)))


def hit_rate(y: Column, p: Column, pct: float) -> Column:
    """Percent of rows with abs(y - p) / y <= pct / 100 (aggregate expression)."""
    hit = F.coalesce(rel_error(y, p) <= F.lit(pct / 100.0), F.lit(False))
    return F.try_divide(100.0 * F.sum(hit.cast("long")), F.count(F.lit(1)).cast("double"))


def r2_expr(y: Column, p: Column) -> Column:
    """1 - SSE/SST over the group; constant labels give 1 if every p = y else 0; NULL under 2 rows."""
    n = F.count(F.lit(1))
    sse = F.sum(F.pow(y - p, 2))
    sst = F.var_pop(y) * n
    constant = F.max(y) == F.min(y)
    perfect = F.max(F.abs(y - p)) == 0
    return (F.when(n < 2, F.lit(None).cast("double"))
            .when(constant, F.when(perfect, F.lit(1.0)).otherwise(F.lit(0.0)))
            .otherwise(1 - sse / sst))


def metric_aggs(y: str = "y", p: str = "p", r2: bool = True, hit_pct: float | None = 10.0) -> list[Column]:
    yc, pc = F.col(y), F.col(p)
    out = [
        F.count(F.lit(1)).alias("n"),
        F.avg(F.pow(yc - pc, 2)).alias("mse"),
        F.avg(F.abs(yc - pc)).alias("mae"),
    ]
    if r2:
        out.append(r2_expr(yc, pc).alias("r2"))
    if hit_pct is not None:
        out.append(hit_rate(yc, pc, hit_pct).alias(f"hit{int(hit_pct)}"))
    return out


def mse(scored: DataFrame, y: str = "y", p: str = "p") -> DataFrame:
    """One row: n, mse and rmse (NULL when there are no rows)."""
    return scored.agg(F.count(F.lit(1)).alias("n"), F.avg(F.pow(F.col(y) - F.col(p), 2)).alias("mse")).withColumn(
        "rmse", F.sqrt("mse"))


def mae(scored: DataFrame, y: str = "y", p: str = "p") -> DataFrame:
    return scored.agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(F.col(y) - F.col(p))).alias("mae"))


def r2(scored: DataFrame, y: str = "y", p: str = "p") -> DataFrame:
    return scored.agg(F.count(F.lit(1)).alias("n"), r2_expr(F.col(y), F.col(p)).alias("r2"))


def within_tolerance(scored: DataFrame, pct: float = 10.0, y: str = "y", p: str = "p") -> DataFrame:
    return scored.agg(F.count(F.lit(1)).alias("n"), hit_rate(F.col(y), F.col(p), pct).alias("hit"))


def tolerance_curve(scored: DataFrame, by: str, thresholds: Sequence[int] = THRESHOLDS,
                    y: str = "y", p: str = "p") -> DataFrame:
    """Percent within each threshold, per value of ``by``: one aggregation, then unpivot."""
    aggs = [hit_rate(F.col(y), F.col(p), t).alias(f"t{t}") for t in thresholds]
    wide = scored.groupBy(by).agg(*aggs)
    return wide.select(by, F.explode(F.array(*[
        F.struct(F.lit(t).alias("threshold"), F.col(f"t{t}").alias("percent")) for t in thresholds
    ])).alias("c")).select(by, "c.threshold", "c.percent")


def metrics_by_group(scored: DataFrame, by: str | Sequence[str], y: str = "y", p: str = "p",
                     r2: bool = True, hit_pct: float | None = 10.0) -> DataFrame:
    by = [by] if isinstance(by, str) else list(by)
    return scored.groupBy(*by).agg(*metric_aggs(y, p, r2, hit_pct))
