import math

import numpy as np
import pytest

from premia.operators.explore import density_curve
from premia.plans import exploration as ex
from tests.helpers import data_dir, duck, same_rows, spark_pdf

CASES = [
    (ex.premium_summary_by_segment, ex.PREMIUM_SUMMARY_SQL),
    (ex.segments_present, ex.SEGMENTS_PRESENT_SQL),
    (ex.category_counts, ex.CATEGORY_COUNTS_SQL),
    (ex.category_cardinality, ex.CATEGORY_CARDINALITY_SQL),
    (ex.profile_policy_features, ex.PROFILE_POLICY_FEATURES_SQL),
    (ex.mean_premium_by_age, ex.MEAN_PREMIUM_BY_AGE_SQL),
    (ex.premium_histogram, ex.PREMIUM_HISTOGRAM_SQL),
    (ex.premium_density, ex.PREMIUM_DENSITY_SQL),
    (ex.premium_by_category, ex.PREMIUM_BY_CATEGORY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_equivalent_sql(spark, folder, job, sql):
    same_rows(spark_pdf(job(spark, data_dir(folder))), duck(sql, data_dir(folder)), rel=1e-7)


def test_summary_all_row_totals_segments(spark):
    rows = {r.segment: r for r in ex.premium_summary_by_segment(spark, data_dir("sf0.01")).collect()}
    assert "All" in rows
    assert rows["All"].n == sum(r.n for k, r in rows.items() if k != "All")


def test_histogram_counts_sum_to_non_null(spark):
    hist = ex.premium_histogram(spark, data_dir("odd")).toPandas()
    summary = ex.premium_summary_by_segment(spark, data_dir("odd")).toPandas().set_index("segment")
    for seg, sub in hist.groupby("segment", dropna=False):
        assert len(sub) == 20
        if seg in summary.index:
            assert sub["n"].sum() == summary.loc[seg, "n"]


def test_approx_quantiles_within_rank_error(spark):
    got = ex.approx_premium_quantiles(spark, data_dir("sf0.01")).toPandas()
    from premia.plans.policy_features import load_policy_features
    import numpy as np
    pdf = load_policy_features(spark, data_dir("sf0.01")).select("Type_risk", "Premium").toPandas()
    allp = np.sort(pdf["Premium"].dropna().to_numpy())
    n = len(allp)
    for q, v in got[got.segment == "All"][["q", "premium"]].itertuples(index=False):
        rank = np.searchsorted(allp, v, side="right")
        assert abs(rank - np.ceil(q * n)) <= 0.01 * n + 1


def test_density_equals_the_direct_sum(spark):
    rng = np.random.default_rng(2)
    groups = {"even": rng.normal(300, 50, 3000), "far value": np.r_[rng.normal(0, 1, 500), 1e4], "two": np.array([1.0, 2.0]),
              "repeated": np.repeat([5.0, 7.5, 40.0], [300, 1, 20]), "one": np.array([3.0, 3.0])}
    rows = [(name, float(v)) for name, values in groups.items() for v in values] + [("even", None)]
    found = density_curve(spark.createDataFrame(rows, "name string, v double"), "v", "name").toPandas()
    assert sorted(set(found.name)) == ["even", "far value", "repeated", "two"]
    for name, curve in found.groupby("name"):
        x, curve = groups[name], curve.sort_values("point")
        h = x.std(ddof=1) * len(x) ** -0.2
        grid = np.linspace(x.min(), x.max(), 200)
        direct = np.exp(-((grid[:, None] - x) / h) ** 2 / 2).sum(axis=1) / h / math.sqrt(2 * math.pi) * (x.max() - x.min()) / 20
        np.testing.assert_allclose(curve.x, grid, rtol=1e-12)
        np.testing.assert_allclose(curve.y, direct, rtol=1e-9, atol=1e-9)
