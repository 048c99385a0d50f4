"""Forests: the split between histograms and single tasks must not show, nor may saving."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from premia.operators import forests
from premia.operators.preprocess import Preprocessor
from premia.presets import ForestParams
from premia.session import run_dir


@pytest.fixture(scope="module")
def rows(spark):
    x, c = F.col("id") * 7919 % 60, F.when(F.col("id") % 5 > 0, (F.col("id") % 5).cast("string"))
    return spark.range(0, 3000, 1, 3).select("id", F.when(x < 55, x).alias("x"), c.alias("c"), (F.col("id") % 11).alias("z")).withColumn(
        "y", F.coalesce("x", F.lit(90)) * 10.0 + F.when(F.col("c") == "2", 300).otherwise(0) + F.col("z"))


def predictions(rows, pre, params):
    return forests.fit_forest(rows, pre, params, "y").score(rows, ["id", "y"]).toPandas().sort_values("id")


def test_large_nodes_are_split_like_small_ones(rows, monkeypatch):
    pre = Preprocessor(numericCols=["x", "z"], categoricalCols=["c"]).fit(rows)
    for bootstrap in (False, True):
        params = ForestParams(trees=3, depth=9, features="all", bootstrap=bootstrap)
        monkeypatch.setattr(forests, "ROWS_BELOW", 500_000)
        alone = predictions(rows, pre, params)
        monkeypatch.setattr(forests, "ROWS_BELOW", 400)
        shared = predictions(rows, pre, params)
        assert np.allclose(alone.prediction, shared.prediction) and len(alone) == 3000
        assert ((alone.prediction - alone.y) ** 2).mean() < 0.02 * alone.y.var()


def test_leaves_hold_the_mean_of_their_rows(rows):
    pre = Preprocessor(numericCols=["x"], categoricalCols=["c"]).fit(rows)
    found = predictions(rows, pre, ForestParams(trees=1, depth=1, features="all", bootstrap=False))
    means = found.groupby("prediction").y.mean()
    assert len(means) == 2 and np.allclose(means.index, means)


def test_a_saved_forest_predicts_the_same(spark, rows):
    pre = Preprocessor(numericCols=["x", "z"], categoricalCols=["c"]).fit(rows)
    forest, path = forests.fit_forest(rows, pre, ForestParams(trees=4, depth=6), "y"), run_dir(spark, "forest-test")
    forest.save(path)
    first, again = (f.score(rows, ["id"]).toPandas().sort_values("id").prediction for f in (forest, forests.Forest.load(path)))
    assert np.array_equal(first, again) and first.nunique() > 10


def test_deep_levels_need_no_pass_of_their_own(spark, rows):
    """Trees are finished in one job however deep they are."""
    pre, jobs = Preprocessor(numericCols=["x", "z"], categoricalCols=["c"]).fit(rows), []
    for depth in (3, 20):
        spark.sparkContext.setJobGroup(f"depth-{depth}", "forest")
        forests.fit_forest(rows, pre, ForestParams(trees=2, depth=depth), "y")
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"depth-{depth}")))
    assert 0 < jobs[0] == jobs[1]
