import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from premia.operators.quantiles import exact_quantiles, quantile_columns

PROBS = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]


def _frame(spark, n=60_000, seed=3):
    rng = np.random.default_rng(seed)
    pdf = pd.DataFrame({
        "g": rng.choice(["hot", "warm", "tiny"], n, p=[0.9, 0.0995, 0.0005]),
        "v": np.round(rng.lognormal(5, 1, n), 1),
    })
    pdf.loc[::41, "v"] = np.nan
    df = spark.createDataFrame(pdf).withColumn("v", F.when(F.isnan("v"), None).otherwise(F.col("v")))
    return pdf, df


def _check(pdf, got):
    for g, sub in pdf.groupby("g"):
        x = sub["v"].dropna().to_numpy()
        for q in PROBS:
            val = got[(got.g == g) & np.isclose(got._quantile, q)]["_value"].iloc[0]
            assert abs(val - np.quantile(x, q)) < 1e-9, (g, q)


def test_exact_on_bracket_path(spark):
    # "hot" and "warm" exceed small_group, so they go through the sketch bracket.
    pdf, df = _frame(spark)
    got = exact_quantiles(df, ["g"], "v", PROBS, small_group=2_000, accuracy=2_000).toPandas()
    _check(pdf, got)


def test_exact_on_window_path(spark):
    pdf, df = _frame(spark, n=5_000)
    got = exact_quantiles(df, ["g"], "v", PROBS).toPandas()
    _check(pdf, got)


def test_ties_and_single_values(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 1.0), ("a", 1.0), ("b", 7.0), ("c", None)], "g string, v double")
    got = {r.g: r for r in quantile_columns(df, ["g"], "v", {"med": 0.5, "q3": 0.75}).collect()}
    assert got["a"].med == 1.0 and got["b"].q3 == 7.0 and "c" not in got


def test_null_group_key(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 3.0), ("x", 2.0)], "g string, v double")
    got = {r.g: r.med for r in quantile_columns(df, ["g"], "v", {"med": 0.5}).collect()}
    assert got == {None: 2.0, "x": 2.0}
