"""Physical-plan checks: the shapes that keep the jobs scalable."""

from premia.plans.policy_features import collapsed_policies, policy_features
from tests.helpers import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_collapse_is_two_exchanges_without_a_window(spark):
    raw = spark.read.parquet(data_dir("sf0.001") + "/policy_renewals.parquet")
    plan = _plan(collapsed_policies(raw))
    assert plan.count("Exchange hashpartitioning") == 2
    assert "Window" not in plan
    assert "partial_max" in plan or "partial_" in plan


def test_feature_scan_prunes_columns(spark):
    raw = spark.read.parquet(data_dir("sf0.001") + "/policy_renewals.parquet")
    plan = _plan(policy_features(raw).select("ID", "Premium"))
    assert "Max_policies" not in plan and "Cost_claims_year" not in plan
