import pytest

from premia.operators import metrics as M
from premia.plans import evaluation as ev
from tests.helpers import data_dir, duck, same_rows, spark_pdf

CASES = [
    (ev.row_errors, ev.ROW_ERRORS_SQL), (ev.mse_rmse, ev.MSE_RMSE_SQL),
    (ev.mean_absolute_error, ev.MEAN_ABSOLUTE_ERROR_SQL), (ev.r2_score, ev.R2_SCORE_SQL),
    (ev.within_tolerance, ev.WITHIN_TOLERANCE_SQL), (ev.tolerance_curve, ev.TOLERANCE_CURVE_SQL),
    (ev.metrics_by_segment, ev.METRICS_BY_SEGMENT_SQL), (ev.metrics_with_overall, ev.METRICS_WITH_OVERALL_SQL),
    (ev.compare_models, ev.COMPARE_MODELS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_equivalent_sql(spark, folder, job, sql):
    same_rows(spark_pdf(job(spark, data_dir(folder))), duck(sql, data_dir(folder)), rel=1e-7)


def test_edge_cases(spark):
    s = spark.createDataFrame([(100.0, 110.0), (100.0, 111.0), (0.0, 0.0), (-100.0, 0.0)], "y double, p double")
    assert M.within_tolerance(s).collect()[0].hit == 50.0
    const = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0)], "y double, p double")
    assert M.r2(const).collect()[0].r2 == 0.0
    perfect = spark.createDataFrame([(1.0, 1.0), (1.0, 1.0)], "y double, p double")
    assert M.r2(perfect).collect()[0].r2 == 1.0
    one = spark.createDataFrame([(1.0, 3.0)], "y double, p double")
    assert M.r2(one).collect()[0].r2 is None
    empty = spark.createDataFrame([], "y double, p double")
    row = M.mse(empty).collect()[0]
    assert row.n == 0 and row.mse is None and row.rmse is None


def test_overall_is_row_weighted(spark):
    s = spark.createDataFrame([("a", 100.0, 100.0), ("b", 100.0, 200.0), ("b", 100.0, 200.0), ("b", 100.0, 200.0)],
                              "segment string, y double, p double")
    from premia.operators.explore import with_overall
    got = {r.segment: r.hit10 for r in M.metrics_by_group(with_overall(s, s.segment), "segment").collect()}
    assert got == {"a": 100.0, "b": 0.0, "All": 25.0}


def test_tolerance_curve_never_decreases(spark):
    pdf = ev.tolerance_curve(spark, data_dir("sf0.01")).toPandas()
    for _, sub in pdf.groupby("segment"):
        vals = sub.sort_values("threshold")["percent"].tolist()
        assert vals == sorted(vals)
