"""Exploratory statistics of a modelling table, as small result DataFrames.

Every statistic is an aggregation with map-side combining; the per-group
bounds that some of them need (histogram edges, density grids) are one row per
group and are joined back only after their size has been checked.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from premia.functions.labels import ALL
from premia.operators.quantiles import quantile_columns
from premia.operators.smalltables import checked_broadcast, join_null_safe

#: Half the width of a density curve's boxes, in units of sqrt(2) times the bandwidth, and terms of the series in each.
BOX_REACH, MOMENTS = 0.25, 16


def with_overall(df: DataFrame, group: Column, name: str = "segment") -> DataFrame:
    """Each row once under its group and once under 'All' (a rollup without Expand)."""
    return df.withColumn(name, F.explode(F.array(group.cast("string"), F.lit(ALL))))


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Distinct values of a column, NULL included as a value of its own."""
    return df.select(col).distinct()


def summary_stats(df: DataFrame, value: str, group: str, groups_seen: DataFrame | None = None) -> DataFrame:
    """Per group: min, max, exact median, mean and count of non-NULL ``value``.

    ``groups_seen`` (one column ``group``) lists groups that must appear even
    when all of their values are NULL (n 0, NULL statistics).
    """
    base = df.groupBy(group).agg(
        F.min(value).alias("min_premium"), F.max(value).alias("max_premium"),
        F.avg(value).alias("mean_premium"), F.count(value).alias("n"),
    )
    med = quantile_columns(df, [group], value, {"median_premium": 0.5})
    out = join_null_safe(base, med, [group], "left")
    return out.select(group, "min_premium", "max_premium", "median_premium", "mean_premium", "n")


def category_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows per (feature, value as text); NULL values form a group of their own."""
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in cols
    ])).alias("kv")).select("kv.feature", "kv.value")
    return stacked.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))


def category_cardinality(df: DataFrame, cols: Sequence[str], max_width: int = 50) -> DataFrame:
    """Distinct values + 1 (NULL counted as a value) and embedding width min(max_width, (n+1)//2)."""
    counts = category_counts(df, cols)
    card = counts.groupBy("feature").agg(F.count(F.lit(1)).alias("distinct_with_null"))
    n_values = (F.col("distinct_with_null") + 1).cast("bigint")
    return card.select(
        "feature", n_values.alias("n_values"),
        F.least(F.lit(max_width), F.floor((n_values + 1) / 2)).cast("int").alias("embedding_width"),
    )


def profile_table(df: DataFrame, type_names: dict[str, str] | None = None) -> DataFrame:
    """One row per column: name, type name, non-NULL count and the table's row count."""
    type_names = type_names or {f.name: f.dataType.simpleString() for f in df.schema.fields}
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c)).alias(c) for c in df.columns])
    stack = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(type_names[c]).alias("data_type"),
                 F.col(c).cast("bigint").alias("non_null")) for c in df.columns
    ]))
    return counts.select(stack.alias("p"), F.col("_rows").alias("row_count")).select(
        "p.column_name", "p.data_type", "p.non_null", "row_count")


def mean_curve(df: DataFrame, x: str, y: str) -> DataFrame:
    """Mean of ``y`` (non-NULL) and row count per non-NULL ``x``."""
    return (df.where(F.col(x).isNotNull()).groupBy(x)
            .agg(F.avg(y).alias(f"mean_{y.lower()}"), F.count(F.lit(1)).alias("n")))


def _bounds(df: DataFrame, value: str, group: str) -> DataFrame:
    return df.where(F.col(value).isNotNull()).groupBy(group).agg(
        F.min(value).alias("_min"), F.max(value).alias("_max"), F.count(value).alias("_n"),
        F.stddev_samp(value).alias("_sd"),
    )


def histogram(df: DataFrame, value: str, group: str, bins: int = 20) -> DataFrame:
    """Equal-width bins from each group's min to max (last bin closed); empty bins give n 0.

    A group whose values are all equal gets the range min - 0.5 .. max + 0.5.
    """
    b = _bounds(df, value, group).select(
        group,
        F.when(F.col("_min") == F.col("_max"), F.col("_min") - 0.5).otherwise(F.col("_min")).alias("_lo"),
        F.when(F.col("_min") == F.col("_max"), F.col("_max") + 0.5).otherwise(F.col("_max")).alias("_hi"),
    )
    b = checked_broadcast(b)
    width = (F.col("_hi") - F.col("_lo")) / bins
    # Division can round a value on an edge into the bin below; the edges as reported decide.
    near = F.floor((F.col(value) - F.col("_lo")) / width).cast("int") + 1
    shift = F.when(F.col(value) < F.col("_lo") + (near - 1) * width, -1).when(
        F.col(value) >= F.col("_lo") + near * width, 1).otherwise(0)
    binned = join_null_safe(df.where(F.col(value).isNotNull()).select(group, value), b, [group]).select(
        group, F.least(near + shift, F.lit(bins)).alias("bin"))
    counts = binned.groupBy(group, "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = b.select(group, "_lo", "_hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = join_null_safe(grid, counts, [group, "bin"], "left")
    w = (F.col("_hi") - F.col("_lo")) / bins
    return out.select(
        group, "bin",
        (F.col("_lo") + (F.col("bin") - 1) * w).alias("lo"),
        F.when(F.col("bin") == bins, F.col("_hi")).otherwise(F.col("_lo") + F.col("bin") * w).alias("hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )


def density_curve(df: DataFrame, value: str, group: str, points: int = 200, bins: int = 20) -> DataFrame:
    """Gaussian kernel density on ``points`` grid points from min to max, scaled to histogram counts.

    Bandwidth h: sample standard deviation * n^(-1/5).  Only groups with at
    least two distinct values.  The sum over all values is a fast Gauss transform
    (Greengard and Strain, 1991; in powers after Yang et al., 2003).  With
    distances in units of sqrt(2) h, a value at t and a grid point at s from the
    centre of the value's box contribute

        exp(-(s - t)^2) = exp(-s^2) * sum over k of (2 s)^k / k! * t^k exp(-t^2)

    so each box needs only the sums of t^k exp(-t^2), and grid points meet boxes
    instead of values.  Boxes reach BOX_REACH to both sides; what is left out
    after MOMENTS terms is below 1e-14 per value.
    """
    b = _bounds(df, value, group).where(F.col("_min") < F.col("_max")).select(
        group, "_min", "_max",
        (F.col("_sd") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)) * math.sqrt(2.0)).alias("_unit"))
    placed = join_null_safe(df.where(F.col(value).isNotNull()).select(group, value), checked_broadcast(b), [group])
    from_min = (F.col(value) - F.col("_min")) / F.col("_unit")
    boxed = placed.withColumn("_box", F.floor(from_min / (2 * BOX_REACH)))
    boxed = boxed.withColumn("_t", from_min - (F.col("_box") + 0.5) * (2 * BOX_REACH))
    moments = boxed.groupBy(group, "_min", "_max", "_unit", "_box").agg(*[
        F.sum(F.exp(-F.col("_t") * F.col("_t")) * F.pow("_t", F.lit(k))).alias(f"_m{k}") for k in range(MOMENTS)])
    x = F.when(F.col("point") == points - 1, F.col("_max")).otherwise(
        F.col("_min") + F.col("point") * (F.col("_max") - F.col("_min")) / (points - 1))
    met = moments.withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1)))).withColumn(
        "_s", (x - F.col("_min")) / F.col("_unit") - (F.col("_box") + 0.5) * (2 * BOX_REACH))
    series = F.col(f"_m{MOMENTS - 1}")
    for k in range(MOMENTS - 1, 0, -1):
        series = F.col(f"_m{k - 1}") + 2 * F.col("_s") / k * series
    # Beyond 26 units the factor is below the smallest double, while the series may overflow.
    near = F.when(F.abs("_s") < 26, F.exp(-F.col("_s") * F.col("_s")) * series).otherwise(0.0)
    total = met.groupBy(group, "_min", "_max", "_unit", "point").agg(F.sum(near).alias("_total"))
    y = F.col("_total") / F.col("_unit") / math.sqrt(math.pi) * (F.col("_max") - F.col("_min")) / bins
    return total.select(group, F.col("point").cast("int").alias("point"), x.alias("x"), y.alias("y"))


def distribution_by_category(df: DataFrame, value: str, group: str, cats: Sequence[str]) -> DataFrame:
    """Per (group, feature, value as text): n, min, quartiles and max of non-NULL ``value``."""
    stacked = df.select(group, F.col(value).alias("_y"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in cats
    ])).alias("kv")).select(group, "kv.feature", "kv.value", "_y")
    keys = [group, "feature", "value"]
    base = stacked.groupBy(*keys).agg(
        F.count("_y").alias("n"), F.min("_y").alias("min_premium"), F.max("_y").alias("max_premium"))
    qs = quantile_columns(stacked, keys, "_y", {"q1": 0.25, "median_premium": 0.5, "q3": 0.75})
    out = join_null_safe(base, qs, keys, "left")
    return out.select(*keys, "n", "min_premium", "q1", "median_premium", "q3", "max_premium")


def approx_quantiles(df: DataFrame, value: str, group: str, probs: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles per group from Spark's mergeable sketch (rank error n/accuracy)."""
    probs = [float(q) for q in probs]
    agg = df.where(F.col(value).isNotNull()).groupBy(group).agg(
        F.percentile_approx(value, probs, accuracy).alias("_a"))
    return agg.select(group, F.inline(F.arrays_zip(
        F.array(*[F.lit(q) for q in probs]).alias("q"), F.col("_a").alias("premium"))))


def mode_per_feature(df: DataFrame, cols: Sequence[str], numeric_order: Sequence[str] = ()) -> DataFrame:
    """Commonest non-NULL value of each column as text; ties go to the smallest value.

    Columns in ``numeric_order`` compare numerically, others by code point.
    """
    stacked = df.select(F.explode(F.array(*[
        F.struct(
            F.lit(c).alias("feature"),
            (F.col(c).cast("double") if c in numeric_order else F.lit(None).cast("double")).alias("num"),
            F.col(c).cast("string").alias("value"),
        ) for c in cols
    ])).alias("kv")).select("kv.*").where(F.col("value").isNotNull())
    counts = stacked.groupBy("feature", "num", "value").agg(F.count(F.lit(1)).alias("c"))
    best = counts.groupBy("feature").agg(
        F.min(F.struct((-F.col("c")).alias("nc"), F.col("num"), F.col("value"))).alias("b"))
    return best.select("feature", F.col("b.value").alias("value"))
