"""Boosted trees: training in one task or in many must not show, and the model must follow from its trees."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from premia.operators import boosting
from premia.operators.preprocess import Preprocessor
from premia.operators.trees import fit_scope
from premia.presets import BoostingParams


@pytest.fixture(scope="module")
def rows(spark):
    x, c = F.col("id") * 7919 % 60, F.when(F.col("id") % 5 > 0, (F.col("id") % 5).cast("string"))
    return spark.range(0, 3000, 1, 3).select("id", F.when(x < 55, x).alias("x"), c.alias("c"), (F.col("id") % 11).alias("z")).withColumn(
        "y", F.coalesce("x", F.lit(90)) * 10.0 + F.when(F.col("c") == "2", 300).otherwise(0) + F.col("z"))


@pytest.mark.parametrize("two_sided", [False, True])
def test_one_task_and_many_grow_the_same_trees(spark, rows, monkeypatch, two_sided):
    pre, params = Preprocessor(numericCols=["x", "z"], categoricalCols=["c"]).fit(rows), BoostingParams(rounds=12, rate=0.2, depth=4)
    found = []
    for most in (1_500_000, 100):
        monkeypatch.setattr(boosting, "ROWS_IN_ONE_TASK", most)
        scope = fit_scope("all", rows, pre, params, "y", two_sided)
        found.append(scope.score(rows, ["id", "y"]).toPandas().sort_values("id"))
    assert len(found[0]) == 3000 and np.allclose(found[0].prediction, found[1].prediction)
    assert ((found[0].prediction - found[0].y) ** 2).mean() < 0.05 * found[0].y.var()


def test_a_single_split_predicts_the_means_of_its_sides(rows):
    """Also where a missing number decides, or a category."""
    params = BoostingParams(rounds=1, depth=1, row_sample=1.0, feature_sample=1.0)
    for numbers, categories, two_sided in ((["x"], [], False), (["x"], [], True), ([], ["c"], False)):
        pre = Preprocessor(numericCols=numbers, categoricalCols=categories).fit(rows)
        scored = fit_scope("all", rows, pre, params, "y", two_sided).score(rows, ["y"]).toPandas()
        means = scored.groupby("prediction").y.mean()
        assert len(means) == 2 and np.allclose(means.index, means)


def test_jobs_do_not_grow_with_the_trees(spark, rows):
    pre, jobs = Preprocessor(numericCols=["x", "z"], categoricalCols=["c"]).fit(rows), []
    for rounds in (2, 20):
        spark.sparkContext.setJobGroup(f"rounds-{rounds}", "boosting")
        fit_scope("all", rows, pre, BoostingParams(rounds=rounds), "y")
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"rounds-{rounds}")))
    assert 0 < jobs[0] == jobs[1]
