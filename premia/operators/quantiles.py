"""Exact quantiles per group without holding a whole group in one task.

Spark's exact ``percentile`` keeps every distinct value of a group in a single
aggregation buffer, which fails for a dominant group at scale.  Here:

* groups with at most ``small_group`` values are ranked exactly with a window
  (bounded: no such group exceeds ``small_group`` rows);
* larger groups first get a bracket around each target rank from Spark's
  mergeable quantile sketch (``percentile_approx``, rank error at most n/accuracy),
  widened to three times that error.  Rows below the bracket are only counted;
  rows inside it are counted per distinct value, and running totals over these
  values give their exact ranks, so a value that fills the column is one row.

Quantile q is the linear interpolation between the order statistics at
position q * (n - 1), as in ``percentile`` / ``quantile_cont``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from premia.operators.smalltables import join_null_safe, small_or_none

SMALL_GROUP = 100_000
ACCURACY = 100_000


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probs: Sequence[float],
    small_group: int = SMALL_GROUP,
    accuracy: int = ACCURACY,
) -> DataFrame:
    """Rows (group..., _quantile, _value, _count): exact quantiles of non-NULL ``value_col``.

    Groups whose values are all NULL are absent; callers add them if needed.
    """
    g = list(group_cols)
    if not g:
        one = df.withColumn("_all", F.lit(1))
        return exact_quantiles(one, ["_all"], value_col, probs, small_group, accuracy).drop("_all")
    probs = [float(q) for q in probs]
    margin = 3.0 / accuracy
    lo_p = [max(0.0, q - margin) for q in probs]
    hi_p = [min(1.0, q + margin) for q in probs]
    vals = df.select(*g, F.col(value_col).cast("double").alias("_v")).where(F.col("_v").isNotNull())

    stats = vals.groupBy(*g).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_v", lo_p, accuracy).alias("_lo"),
        F.percentile_approx("_v", hi_p, accuracy).alias("_hi"),
    )
    small_stats = small_or_none(stats)
    if small_stats is not None:
        sizes = [r["_n"] for r in small_stats.select("_n").collect()]
        has_small = any(n <= small_group for n in sizes)
        has_big = any(n > small_group for n in sizes)
        stats = small_stats
    else:
        has_small = has_big = True
    targets = stats.select(
        *g, "_n",
        F.inline(F.arrays_zip(
            F.array(*[F.lit(i) for i in range(len(probs))]).alias("_qi"),
            F.array(*[F.lit(q) for q in probs]).alias("_q"),
            F.col("_lo").alias("_lo_v"), F.col("_hi").alias("_hi_v"),
        )),
    )
    pos = F.col("_q") * (F.col("_n") - 1)
    targets = targets.select(
        *g, "_n", "_qi", "_q", "_lo_v", "_hi_v",
        F.floor(pos).cast("long").alias("_k0"), F.ceil(pos).cast("long").alias("_k1"),
        (pos - F.floor(pos)).alias("_frac"),
    )
    is_small = F.col("_n") <= small_group

    parts = []
    if has_small:
        # Small groups: exact ranks over the whole (bounded) group.
        small_vals = join_null_safe(vals, stats.where(is_small).select(*g), g)
        ranked_small = small_vals.select(
            *g, "_v", (F.row_number().over(Window.partitionBy(*g).orderBy("_v")) - 1).alias("_r")).withColumn("_to", F.col("_r"))
        parts.append(_pick(join_null_safe(ranked_small, targets.where(is_small), g), g))
    if has_big:
        # Large groups: count below the bracket, rank only inside it.
        vb = join_null_safe(vals, targets.where(~is_small), g)
        below = vb.groupBy(*g, "_qi").agg(F.sum((F.col("_v") < F.col("_lo_v")).cast("long")).alias("_below"))
        inside = vb.where((F.col("_v") >= F.col("_lo_v")) & (F.col("_v") <= F.col("_hi_v")))
        kept = [*g, "_qi", "_q", "_n", "_k0", "_k1", "_frac", "_v"]
        inside = join_null_safe(inside.groupBy(*kept).agg(F.count(F.lit(1)).alias("_c")), below, g + ["_qi"])
        upto = F.col("_below") + F.sum("_c").over(Window.partitionBy(*g, "_qi").orderBy("_v"))
        ranked_big = inside.select(*kept, (upto - F.col("_c")).alias("_r"), (upto - 1).alias("_to"))
        parts.append(_pick(ranked_big, g))
    if not parts:
        parts.append(_pick(join_null_safe(vals.select(*g, "_v", F.lit(0).cast("long").alias("_r"), F.lit(0).cast("long").alias("_to")),
                                          targets, g), g))
    out = parts[0]
    for extra in parts[1:]:
        out = out.unionByName(extra)
    return out.select(*g, F.col("_q").alias("_quantile"), F.col("_value"), F.col("_n").alias("_count"))


def _pick(ranked: DataFrame, g: list[str]) -> DataFrame:
    """The values whose ranks, ``_r`` to ``_to``, hold the wanted positions."""
    at = lambda k: F.col(k).between(F.col("_r"), F.col("_to"))
    hit = ranked.where(at("_k0") | at("_k1"))
    agg = hit.groupBy(*g, "_qi", "_q", "_n", "_frac").agg(
        F.max(F.when(at("_k0"), F.col("_v"))).alias("_v0"),
        F.max(F.when(at("_k1"), F.col("_v"))).alias("_v1"),
    )
    return agg.select(
        *g, "_qi", "_q", "_n",
        (F.col("_v0") + F.col("_frac") * (F.col("_v1") - F.col("_v0"))).alias("_value"),
    )


def quantile_columns(
    df: DataFrame, group_cols: Sequence[str], value_col: str, named_probs: dict[str, float], **kw
) -> DataFrame:
    """Exact quantiles pivoted to one column per name: (group..., name1, name2, ...)."""
    names = list(named_probs)
    long = exact_quantiles(df, group_cols, value_col, [named_probs[n] for n in names], **kw)
    aggs = [F.max(F.when(F.col("_quantile") == F.lit(float(named_probs[n])), F.col("_value"))).alias(n)
            for n in names]
    return long.groupBy(*group_cols).agg(*aggs)
