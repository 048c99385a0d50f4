"""Connected components of a link table, as DataFrame jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from premia.llm.tables import written


def _with_least_neighbour(pairs: DataFrame) -> DataFrame:
    """Each (node, other) with the least id among the node and its others."""
    least = pairs.groupBy("node").agg(F.min("other").alias("least")).select(
        "node", F.least("node", "least").alias("least"))
    return pairs.join(least, "node")


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select(F.col("a").alias("node"), F.col("b").alias("other")).unionAll(
        links.select(F.col("b").alias("node"), F.col("a").alias("other")))
    return _with_least_neighbour(both).where("other > node").select(
        F.col("other").alias("a"), F.col("least").alias("b")).where("a != b").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    starred = _with_least_neighbour(down)
    return starred.select(F.col("other").alias("a"), F.col("least").alias("b")).unionAll(
        starred.select(F.col("node").alias("a"), F.col("least").alias("b"))).where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b): component is the least id it is linked with, directly or not.

    Alternates large-star and small-star steps until every id hangs directly
    on the least id of its component.  An id with very many links is summed up
    before the shuffle and joined, never gathered in one task.
    """
    links = written(links.select("a", "b").where("a != b").distinct(), "links")
    before = None
    while True:
        now = tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before or now[0] == 0:
            break
        before = now
        links = written(_small_star(_large_star(links)), "links")
    roots = links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionAll(roots)
