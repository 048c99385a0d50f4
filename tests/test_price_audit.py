"""Cross-priced policies and years priced in advance."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from premia.operators.split import with_folds
from tests.helpers import data_dir

METRICS = ["n_train", "n", "unscored", "mse", "mae", "hit10", "bias"]


def test_folds_are_even_and_ignore_row_order(spark):
    rows = spark.range(1003).select(F.col("id").alias("ID"), F.when(F.col("id") < 3, 1).otherwise(2).alias("part"))
    folds = with_folds(rows, "ID", "part", 5).toPandas()
    sizes = folds.groupby(["part", "fold"]).size()
    assert list(sizes[1]) == [1, 1, 1] and list(sizes[2]) == [200] * 5
    again = with_folds(rows.repartition(7).orderBy(F.desc("ID")), "ID", "part", 5).toPandas()
    assert folds.set_index("ID").fold.sort_index().equals(again.set_index("ID").fold.sort_index())
