"""A forest in several parts against the parts themselves and the training mean."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from premia.operators.forest_parts import fit_forest_parts, score_forest_parts
from premia.operators.preprocess import Preprocessor
from premia.plans import contract_models
from premia.presets import ForestParams
from premia.session import run_dir
from premia.sources.model_store import load_scopes
from tests.helpers import data_dir


def test_parts_share_all_rows_and_average(spark):
    rows = spark.range(900).select("id", (F.col("id") % 30).alias("x"), F.when(F.col("id") % 2 == 0, "a").alias("c"),
                                   (F.col("id") % 30 * 10.0).alias("y"))
    pre, root = Preprocessor(numericCols=["x"], categoricalCols=["c"]).fit(rows), run_dir(spark, "forest-parts-test")
    fit_forest_parts(rows, "id", pre, ForestParams(trees=7, depth=8, features="all"), "y", root, rows_per_part=300)
    models = [load_scopes(spark, r.folder)[0] for r in spark.read.parquet(f"{root}/parts").collect()]
    assert [m.model.getNumTrees for m in models] == [3, 3, 3]
    found = score_forest_parts(rows, root, ["id", "y"]).toPandas().set_index("id").sort_index()
    each = [m.score(rows, ["id"]).toPandas().set_index("id").prediction.sort_index() for m in models]
    assert np.allclose(found.prediction, sum(each) / 3) and len(found) == 900
    assert ((found.prediction - found.y) ** 2).mean() < 0.05 * found.y.var()


@pytest.mark.parametrize("rows_per_part", [10**6, 2000])
def test_contract_forest_beats_the_mean(spark, rows_per_part):
    report = contract_models.train_contract_forest(spark, data_dir("sf0.01"), trees=6, rows_per_part=rows_per_part).first()
    n, variance = contract_models.build_contract_features_basic(spark, data_dir("sf0.01")).agg(
        F.count("PREMIUM"), F.var_pop("PREMIUM")).first()
    assert report.n_train + report.n_test == n and report.mse < 0.9 * variance
