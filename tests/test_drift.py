import numpy as np
import pytest
from pyspark.sql import functions as F

from premia.plans.drift import feature_drift, quote_drift_by_feature
from premia.presets import POLICY_CATEGORICALS, POLICY_NUMERICS
from tests.helpers import data_dir


def _rows(spark, powers, fuels, segment=3):
    """Made-up rows that differ in power and fuel alone."""
    rows = spark.createDataFrame([(segment, p, f) for p, f in zip(powers, fuels)], "Type_risk int, Power int, Type_fuel string")
    others = [c for c in POLICY_NUMERICS + POLICY_CATEGORICALS if c not in rows.columns]
    return rows.select("*", *[F.lit(None).cast("int").alias(c) for c in others])


def _drift(policies, quotes):
    return {(r.Type_risk, r.feature): r for r in feature_drift(policies, quotes).collect()}


def test_distances_of_small_tables(spark):
    policies = _rows(spark, [10, 20, 30, 40, None], ["P", "P", "D", "D", "D"])
    quotes = _rows(spark, [5, 20, 50, 40], ["P", "p", None, "D"]).unionByName(_rows(spark, [1], ["P"], segment=1))
    got = _drift(policies, quotes)
    assert len(got) == len(POLICY_NUMERICS + POLICY_CATEGORICALS) and {k[0] for k in got} == {3}
    power, fuel, age = got[3, "Power"], got[3, "Type_fuel"], got[3, "Age"]
    assert (power.n_policies, power.n_quotes, power.distance, power.unseen) == (4, 4, 0.25, 0.5)
    assert (fuel.n_policies, fuel.n_quotes) == (5, 3)
    assert fuel.distance == pytest.approx((abs(2 / 5 - 1 / 3) + abs(3 / 5 - 1 / 3) + 1 / 3) / 2)
    assert fuel.unseen == pytest.approx(1 / 3)
    assert (age.n_policies, age.n_quotes, age.distance, age.unseen) == (0, 0, None, None)


def test_equal_tables_have_no_distance_and_repeats_change_nothing(spark):
    policies, quotes = _rows(spark, [1, 2, 3], ["P", "D", "D"]), _rows(spark, [2, 9], ["P", "P"])
    same = _drift(policies, policies.unionByName(policies))
    assert same[3, "Power"].distance == same[3, "Type_fuel"].distance == same[3, "Power"].unseen == 0
    once, twice = _drift(policies, quotes), _drift(policies, quotes.unionByName(quotes))
    assert all(once[k].distance == twice[k].distance and once[k].unseen == twice[k].unseen for k in once)
