"""Small arithmetic helpers that stay NULL-safe under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def claims_rate(claims: Column | str, years: Column | str) -> Column:
    """Claims per year on the policy: claims / (years + 1); NULL when the divisor is 0."""
    return F.try_divide(_col(claims).cast("double"), (_col(years) + 1).cast("double"))


def interaction(a: Column | str, b: Column | str) -> Column:
    """Product of two features as a 64-bit integer; NULL if either is NULL."""
    return _col(a).cast("bigint") * _col(b).cast("bigint")


def category_cross(a: Column | str, b: Column | str) -> Column:
    """'<a>_<b>' as text; NULL if either is NULL (concat, not concat_ws)."""
    return F.concat(_col(a).cast("string"), F.lit("_"), _col(b).cast("string"))


def parse_number(text: Column | str, type_name: str) -> Column:
    """Text to a number of the given type; NULL for junk, overflow or NaN/infinity."""
    t = _col(text)
    v = t.try_cast(type_name)
    if type_name in ("double", "float"):
        v = F.when(F.isnan(v) | (F.abs(v) == F.lit(float("inf"))), F.lit(None).cast(type_name)).otherwise(v)
    return v
