"""What the leaves of a saved tree model ask of a row, and two explanations that follow from it.

A row reaches a leaf if it meets the leaf's bounds on the few features that its
path splits on.  That is enough to tell how much each feature adds to a price
(:func:`contributions`), and how a model's mean price moves with one feature
(:func:`reach_counts`, :func:`mean_with_feature`), without scoring rows anew for
every feature, order of features or value.

A feature is a source column: the indicators of a category belong together.
The work per row grows with the number of leaves.  Tables per leaf have two to the
power of its features as rows, so these functions suit boosted trees, not deep forests.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from premia.workers import send_by_value


@dataclass(frozen=True)
class Leaf:
    value: float
    """Its prediction times the weight of its tree."""
    features: list[int]
    """The features that its path splits on."""
    shares: list[float]
    """Per feature, the share of training rows that took the path's side at the splits on it."""
    bounds: list[tuple[int, int, float, float]]
    """(position in ``features``, slot, low, high): a row must have low < slot value <= high."""

    def met(self, slots: np.ndarray) -> np.ndarray:
        """Per feature of the leaf and row of ``slots``: does the row meet the bounds on it?"""
        met = np.ones((len(self.features), len(slots)), dtype=bool)
        for position, slot, low, high in self.bounds:
            met[position] &= (slots[:, slot] > low) & (slots[:, slot] <= high)
        return met


def read_leaves(spark: SparkSession, model_path: str, weights: list[float], feature_of_slot: list[int]) -> list[Leaf]:
    """The leaves of a saved tree ensemble; ``weights`` are those of its trees."""
    node = F.col("nodeData")
    trees = defaultdict(dict)
    for n in spark.read.parquet(f"{model_path}/data").select(
            "treeID", node["id"].alias("id"), node["prediction"].alias("prediction"), node["rawCount"].alias("rows"),
            node["leftChild"].alias("left"), node["rightChild"].alias("right"), node["split"]["featureIndex"].alias("slot"),
            F.get(node["split"]["leftCategoriesOrThreshold"], F.lit(0)).alias("cut")).toLocalIterator():
        trees[n.treeID][n.id] = n
    leaves = []
    for tree, nodes in sorted(trees.items()):
        paths = [(nodes[0], {}, {})]
        while paths:
            n, shares, bounds = paths.pop()
            if n.left < 0:
                features = list(shares)
                leaves.append(Leaf(n.prediction * weights[tree], features, list(shares.values()), [
                    (features.index(feature_of_slot[slot]), slot, low, high) for slot, (low, high) in bounds.items()]))
                continue
            feature, (low, high) = feature_of_slot[n.slot], bounds.get(n.slot, (-np.inf, np.inf))
            for child, span in ((nodes[n.left], (low, min(high, n.cut))), (nodes[n.right], (max(low, n.cut), high))):
                share = shares.get(feature, 1.0) * child.rows / n.rows
                paths.append((child, {**shares, feature: share}, {**bounds, n.slot: span}))
    return leaves


def base_value(leaves: list[Leaf]) -> float:
    """The model's output for a row of which no feature is known."""
    return float(sum(leaf.value * np.prod(leaf.shares) for leaf in leaves))


def _shapley_values(leaf: Leaf) -> np.ndarray:
    """What each feature of the leaf adds, for every combination of met bounds (bit k: feature k's are met).

    With a set S of known features, the leaf gives its value times 1 or 0 for each
    feature in S and times the share for each other one.  The mean over all orders of a
    feature's effect is an integral over the chance t that another feature is known
    before it (Owen, 1972), here of a polynomial that Gauss's rule integrates exactly.
    """
    m = len(leaf.features)
    met = (np.arange(1 << m)[:, None] >> np.arange(m) & 1).astype(float)
    points, weights = np.polynomial.legendre.leggauss((m + 1) // 2)
    t = (points[:, None, None] + 1) / 2
    shares = np.array(leaf.shares)
    factors = met * t + shares * (1 - t)
    others = factors.prod(axis=2, keepdims=True) / factors
    return leaf.value * (met - shares) * np.tensordot(weights / 2, others, 1)


def contributions(leaves: list[Leaf], slots: np.ndarray, n_features: int) -> np.ndarray:
    """Shapley value of every feature for each row of ``slots``; with the base value they sum to the model's output."""
    added = np.zeros((len(slots), n_features))
    for leaf in leaves:
        if leaf.features:
            combination = (1 << np.arange(len(leaf.features))) @ leaf.met(slots)
            added[:, leaf.features] += _shapley_values(leaf)[combination]
    return added


def reach_counts(rows: DataFrame, leaves: list[Leaf]) -> list[np.ndarray]:
    """Per leaf: for each of its features the rows that meet the bounds on all others, then the rows that reach it.

    ``rows`` has the model's input in ``features``.  Tasks count their rows and Spark
    adds up the counts, which are as many as the model has splits on its paths.
    """
    send_by_value()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = [np.zeros(len(leaf.features) + 1, dtype=np.int64) for leaf in leaves]
        for batch in batches:
            if len(batch):
                slots = np.stack(batch["slots"])
                for leaf, found in zip(leaves, counts):
                    missed = ~leaf.met(slots)
                    n_missed = missed.sum(axis=0)
                    found[:-1] += ((n_missed == 0) | (missed & (n_missed == 1))).sum(axis=1)
                    found[-1] += (n_missed == 0).sum()
        yield pd.DataFrame([(i, k, n) for i, found in enumerate(counts) for k, n in enumerate(found) if n],
                           columns=["leaf", "position", "n"])

    totals = [np.zeros(len(leaf.features) + 1, dtype=np.int64) for leaf in leaves]
    counted = rows.select(vector_to_array("features").alias("slots")).mapInPandas(count, "leaf int, position int, n long")
    for r in counted.groupBy("leaf", "position").agg(F.sum("n").alias("n")).toLocalIterator():
        totals[r.leaf][r.position] = r.n
    return totals


def mean_with_feature(leaves: list[Leaf], counts: list[np.ndarray], n_rows: int, feature: int, slots: np.ndarray) -> np.ndarray:
    """Mean output over all counted rows if each had the ``feature`` as in a row of ``slots``, for every such row."""
    total = np.zeros(len(slots))
    for leaf, found in zip(leaves, counts):
        if feature in leaf.features:
            k = leaf.features.index(feature)
            total += leaf.value * found[k] * leaf.met(slots)[k]
        else:
            total += leaf.value * found[-1]
    return total / n_rows
