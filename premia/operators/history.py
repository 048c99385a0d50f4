"""Policy histories: pick one row per key and summarise all of its rows.

A policy (``ID``) has one row per renewal.  Collapsing keeps the latest row's
attributes and replaces the premium by the mean over every renewal.  Both parts
are computed in one aggregation on the key: Spark combines rows map-side
before the shuffle, so a fleet policy holding a large share of all rows sends
one partial row per input partition instead of all its rows to one task (a
ranking window over the key would do the latter).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    key: str,
    order: Sequence[Column],
    payload: Sequence[str] | None = None,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple, plus ``extra_aggs``.

    ``order`` must make the choice unique within a key (add a tiebreak column);
    otherwise the pick among equal tuples is by the payload's own ordering.
    ``extra_aggs`` are aggregate expressions over all of the key's rows.
    """
    payload = [c for c in (payload or df.columns) if c != key]
    ordered = F.struct(
        *[o.alias(f"_o{i}") for i, o in enumerate(order)],
        F.struct(*[F.col(c) for c in payload]).alias("row"),
    )
    agg = df.groupBy(key).agg(F.max(ordered).alias("_best"), *extra_aggs)
    extras = [c for c in agg.columns if c not in (key, "_best")]
    return agg.select(key, *[F.col(f"_best.row.{c}").alias(c) for c in payload], *extras)


def mean_by_key(df: DataFrame, key: str, col: str, alias: str | None = None) -> DataFrame:
    """Mean of ``col`` per key, skipping missing values."""
    return df.groupBy(key).agg(F.avg(col).alias(alias or col))


def replace_with_group_mean(df: DataFrame, key: str, col: str) -> DataFrame:
    """Overwrite ``col`` with its mean over the key's rows; rows with a NULL key drop out.

    Implemented as aggregate-then-join so the hot key is pre-aggregated map-side.
    """
    means = mean_by_key(df.where(F.col(key).isNotNull()), key, col, "_mean")
    return df.join(means, key, "inner").withColumn(col, F.col("_mean")).drop("_mean")
