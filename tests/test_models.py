import math
import os
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from premia.operators.trees import fit_scope
from premia.plans import explain, monitoring, training
from premia.plans.policy_features import load_policy_features
from premia.presets import  SEGMENT
from premia.session import run_dir
from premia.sources.model_store import load_scopes, save_scopes
from tests.helpers import data_dir, same_rows, spark_pdf

ROUNDS = 10
SF = "sf0.01"


def _mean_baseline(split, by):
    pdf = split.select(SEGMENT, "Premium", "is_test").toPandas()
    out = {}
    groups = pdf.groupby(SEGMENT) if by else [("All", pdf)]
    for seg, sub in groups:
        mu = sub[~sub.is_test].Premium.mean()
        out[seg] = float(np.mean((sub[sub.is_test].Premium - mu) ** 2))
    return out


def test_segment_models_beat_training_mean_and_reload(spark):
    report = training.train_segment_price_models(spark, data_dir(SF), rounds=ROUNDS).toPandas()
    scopes = training.segment_price_models(spark, data_dir(SF), ROUNDS)
    split = training.policy_split(spark, data_dir(SF), SEGMENT)
    base = _mean_baseline(split, SEGMENT)
    for r in report.itertuples():
        assert r.mse < base[r.Type_risk]
        n = r.n_train + r.n_test
        assert r.n_test == math.ceil(0.2 * n)
    root = run_dir(spark, "reload-check")
    save_scopes(spark, scopes, root)
    again = load_scopes(spark, root)
    rows = split.where(F.col(SEGMENT) == 3).limit(200)
    a = spark_pdf(scopes[2].score(rows, ["ID"]))
    b = spark_pdf(again[2].score(rows, ["ID"]))
    same_rows(a, b, rel=0, abs_tol=0)


def test_routed_scoring_equals_each_segment_alone(spark, capsys):
    scopes = training.segment_price_models(spark, data_dir(SF), ROUNDS)
    routed = training.predict_by_segment(spark, data_dir(SF), rounds=ROUNDS)
    f = load_policy_features(spark, data_dir(SF))
    assert routed.count() == f.count() == routed.select("ID").distinct().count()
    for s in scopes:
        alone = spark_pdf(s.score(f.where(F.col(SEGMENT) == int(s.name)), ["ID"]))
        mine = spark_pdf(routed.where(F.col(SEGMENT) == int(s.name)).select("ID", "prediction"))
        same_rows(mine, alone)
    assert routed.where(F.col(SEGMENT).isNull() & F.col("prediction").isNotNull()).count() == 0
    capsys.readouterr()
    routed.explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == plan.count("PartitionFilters: [") - plan.count("PartitionFilters: []")


def test_error_by_delivery_covers_every_held_out_renewal(spark):
    folder = data_dir(SF)
    report = monitoring.model_error_by_delivery(spark, folder, rounds=ROUNDS).toPandas()
    split = training.policy_split(spark, folder, SEGMENT)
    raw = spark.read.parquet(f"{folder}/policy_renewals.parquet").toPandas().drop_duplicates(["source_file", "line_no"])
    held = set(split.where(f"is_test and {SEGMENT} is not null").toPandas().ID)
    valid = pd.to_datetime(raw.Date_last_renewal, format="%d/%m/%Y", errors="coerce").notna()
    assert (report.n + report.unscored).sum() == (valid & raw.Premium.notna() & raw.ID.isin(held)).sum() > 0
    assert not report.duplicated(["source_file", "renewal_month", SEGMENT]).any()
    # A policy renewed once has the same features here as in the policy table, so the same prediction.
    scored = monitoring.scored_renewals(spark, folder, ROUNDS).toPandas().drop_duplicates("ID", keep=False)
    policies = training.predict_by_segment(spark, folder, rounds=ROUNDS).toPandas().set_index("ID").prediction
    once = scored[scored.ID.isin(raw[valid].ID.drop_duplicates(keep=False))]
    assert len(once) and np.allclose(once.prediction, policies[once.ID], equal_nan=True)


def test_pooled_models_report_all_row(spark):
    for job in (training.train_pooled_price_model, training.fit_leaf_limited_pooled):
        rep = job(spark, data_dir(SF), rounds=ROUNDS).toPandas().set_index("segment")
        assert "All" in rep.index
        assert rep.loc["All", "n_test"] == rep.drop(index="All").n_test.sum() or rep.loc["All", "n_test"] >= rep.drop(index="All").n_test.sum()


def test_importances_sum_to_one_and_roll_up(spark):
    imp = explain.feature_importances(spark, data_dir(SF), rounds=ROUNDS).toPandas()
    for scope, sub in imp.groupby("scope"):
        assert abs(sub.importance.sum() - 1.0) < 1e-9 and (sub.importance >= 0).all()
    rolled = explain.rollup(spark.createDataFrame(imp)).toPandas()
    for scope, sub in rolled.groupby("scope"):
        assert abs(sub.importance.sum() - 1.0) < 1e-9
    ranks = explain.importances_by_segment(spark, data_dir(SF), rounds=ROUNDS).toPandas()
    for _, sub in ranks.groupby("scope"):
        assert sorted(sub["rank"]) == list(range(1, len(sub) + 1))
        ordered = sub.sort_values("rank")
        assert list(ordered.importance) == sorted(ordered.importance, reverse=True)


def test_split_counts_match_internal_nodes(spark):
    counts = explain.split_count_importances(spark, data_dir(SF), rounds=ROUNDS).toPandas()
    scopes, _ = training.leaf_limited_by_segment(spark, data_dir(SF), ROUNDS)
    for s in scopes:
        internal = (s.model.totalNumNodes - s.model.getNumTrees) // 2
        assert counts[counts.scope == s.name].splits.sum() == internal


def test_validation_curve_falls(spark):
    curve = explain.validation_curve(spark, data_dir(SF), rounds=ROUNDS).orderBy("round").toPandas()
    assert len(curve) == ROUNDS and curve.rmse.iloc[-1] < curve.rmse.iloc[0]
