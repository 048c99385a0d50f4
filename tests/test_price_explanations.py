"""Contributions to prices and response curves, against brute force over the saved models."""

from itertools import combinations
from math import factorial

import numpy as np
import pytest
from pyspark.sql import functions as F

from premia.operators.tree_paths import Leaf, base_value, contributions
from premia.plans import price_explanations as px
from premia.plans import training
from premia.presets import SEGMENT
from tests.helpers import data_dir

ROUNDS, SF, AS_OF = 10, "sf0.01", "2024-05-15"


def test_contributions_average_over_all_orders():
    rng = np.random.default_rng(3)
    leaves = [Leaf(float(rng.normal()), features, list(rng.uniform(0.1, 0.9, len(features))),
                   [(k, f, -0.5, 0.7) for k, f in enumerate(features)])
              for features in ([], [2], [0, 1], [3, 0, 2], [1, 2, 3, 0], [4, 3, 2, 1, 0])]
    slots = rng.normal(size=(20, 5))

    def output(row, known):
        return sum(leaf.value * np.prod([float(-0.5 < row[f] <= 0.7) if f in known else share
                                         for f, share in zip(leaf.features, leaf.shares)]) for leaf in leaves)

    found = contributions(leaves, slots, 5)
    for row, added in zip(slots, found):
        for f in range(5):
            others = [g for g in range(5) if g != f]
            want = sum(factorial(n) * factorial(4 - n) / factorial(5) * (output(row, {*known, f}) - output(row, known))
                       for n in range(5) for known in combinations(others, n))
            assert added[f] == pytest.approx(want, abs=1e-12)
        assert base_value(leaves) + added.sum() == pytest.approx(output(row, set(range(5))))


def test_curves_equal_scoring_changed_policies(spark):
    curves = px.premium_response_curves(spark, data_dir(SF), ROUNDS).toPandas()
    assert not curves.duplicated([SEGMENT, "feature", "point"]).any()
    scopes = {int(s.name): s for s in training.segment_price_models(spark, data_dir(SF), ROUNDS)}
    policies = training.policies_by_segment(spark, data_dir(SF))
    for segment, feature in ((1, "Age"), (3, "Value_vehicle"), (3, "Type_fuel"), (2, "Area")):
        scope = scopes[segment]
        own = policies.where((F.col(SEGMENT) == segment) & scope.preprocessor.seen())
        curve = curves[(curves[SEGMENT] == segment) & (curves.feature == feature)].sort_values("point")
        if curve.x.notna().all():
            values = np.sort(own.select(feature).toPandas()[feature].dropna().to_numpy(dtype=float))
            n = len(values)
            assert list(curve.x) == sorted({values[max(1, -(-j * n // 20)) - 1] for j in range(21)})
        else:
            texts = own.select(F.col(feature).cast("string")).distinct().toPandas()[feature]
            assert set(curve.category.dropna()) == set(texts.dropna())
        for row in (curve.iloc[0], curve.iloc[-1]):
            value = F.lit(float(row.x)) if row.category is None else F.lit(row.category)
            changed = own.withColumn(feature, value.cast(own.schema[feature].dataType))
            n, mean = scope.score(changed, ["ID"]).agg(F.count("ID"), F.avg("prediction")).first()
            assert row.n_policies == n and row.mean_premium == pytest.approx(mean, rel=1e-9)
