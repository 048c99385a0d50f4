"""How training rows are dealt to tasks."""

from pyspark.sql import functions as F

from premia.operators import trees
from premia.operators.preprocess import Preprocessor
from premia.presets import BoostingParams


def test_a_training_task_holds_a_bounded_number_of_rows(spark, monkeypatch):
    sizes = []

    class Recorder:
        def fit(self, rows):
            sizes.append([r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()])

    monkeypatch.setattr(trees, "estimator_for", lambda params: Recorder())
    monkeypatch.setattr(trees, "ROWS_PER_TASK", 100)
    for n in (1000, 90):
        rows = spark.range(0, n, 1, 1).withColumn("y", F.col("id") * 2.0)
        trees.fit_scope("all", rows, Preprocessor(numericCols=["id"], categoricalCols=[]).fit(rows), BoostingParams(), "y")
    assert sum(sizes[0]) == 1000 and max(sizes[0]) <= 110 and sizes[1] == [90]


def test_empty_partitions_do_not_hide_a_large_one(spark, monkeypatch):
    monkeypatch.setattr(trees, "ROWS_PER_TASK", 100)
    rows = spark.range(0, 20_000, 1, 20).where("id < 1000")
    sizes = [r["count"] for r in trees.in_bounded_tasks(rows).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 1000 and max(sizes) <= 110
