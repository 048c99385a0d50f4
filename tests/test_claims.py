import re

import pytest

from premia.plans import claims
from tests.helpers import data_dir, duck, same_rows, spark_pdf


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_loss_ratios_match_equivalent_sql(spark, folder):
    found = spark_pdf(claims.loss_ratio_by_group(spark, data_dir(folder)))
    same_rows(found, duck(claims.LOSS_RATIO_BY_GROUP_SQL, data_dir(folder)))
    totals = found.groupby(["segment", "feature"]).n_renewals.sum().reset_index()
    assert totals.groupby("segment").n_renewals.nunique().eq(1).all()


def test_policies_are_counted_from_one_row_each(spark):
    rows = spark.createDataFrame(
        [(1, 1, "a", 1), (1, 1, "a", 1), (1, 2, "a", 1), (2, None, "a", None), (3, 1, None, None), (None, 1, "a", 1)],
        "ID long, Type_risk int, Type_fuel string, N_claims_year int").selectExpr(
        "*", "10D AS Premium", "5D AS Cost_claims_year", "DATE '2015-02-01' AS Date_last_renewal",
        "DATE '1980-02-01' AS Date_birth", "1 AS Area", "0 AS Second_driver", "'1' AS Distribution_channel", "0 AS Payment")
    found = claims.loss_ratios(rows)
    fuel = {(r.segment, r.value): (r.n_renewals, r.n_policies, r.n_claims) for r in found.where("feature = 'Type_fuel'").collect()}
    assert fuel == {("All", "a"): (5, 2, 4), ("All", None): (1, 1, 0), ("Motorbike", "a"): (3, 1, 3),
                    ("Motorbike", None): (1, 1, 0), ("Van", "a"): (1, 1, 1)}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"keys=\[[^]]*value#[^]]*\bID#", plan) and re.search(r"keys=\[ID#", plan)
