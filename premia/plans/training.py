"""Training jobs: premium models per vehicle segment or pooled, with held-out accuracy.

Every job splits policies with the exact seeded 80/20 split (per segment or
over the whole table), fits preprocessors on all rows of their scope, trains
on the training rows and reports mse, mae (r2) and the share of predictions
within 10% on the test rows.  Fitted scopes are saved under the work folder,
keyed by the input's fingerprint and the settings, and reused by later jobs
(pricing, prediction, explanation) instead of being trained again.

Training budget: the presets in :mod:`premia.presets` carry the full
settings (1000 boosting rounds, 700 forest trees).  With many training rows every
tree level takes a Spark job, a fixed cost whatever the data size; the jobs therefore default to ``JOB_ROUNDS`` rounds and
``JOB_TREES`` trees and take ``rounds=`` / ``trees=`` for the full budget.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from premia.functions.labels import SEGMENT_NAMES, segment_name
from premia.operators import metrics as M
from premia.operators.explore import with_overall
from premia.operators.materialize import stored_table
from premia.operators.preprocess import Preprocessor
from premia.operators.split import holdout_split
from premia.operators.trees import Scope, fit_scopes, with_rounds
from premia.plans.policy_features import load_policy_features, renewals_path
from premia.presets import (
    DEFAULT_BOOSTING, LEAF_LIMITED_BOOSTING, POLICY_CATEGORICALS, POLICY_FOREST, POLICY_NUMERICS,
    POOLED_BOOSTING, SEGMENT, SEGMENT_BOOSTING,
)
from premia.session import run_dir, workdir
from premia.sources.model_store import data_fingerprint, load_scopes, path_exists, save_scopes

JOB_ROUNDS = 30
JOB_TREES = 30
NAMED_SEGMENTS = list(SEGMENT_NAMES.values())


def labelled_policies(spark: SparkSession, data_dir: str, impute: bool = True) -> DataFrame:
    """Policy modelling rows with a premium."""
    return load_policy_features(spark, data_dir, impute=impute).where(F.col("Premium").isNotNull())


def policy_split(spark: SparkSession, data_dir: str, by: str | None, impute: bool = True,
                 seed: int = 42) -> DataFrame:
    """Labelled policies with ``is_test``, stored once per input snapshot, split and seed."""
    return stored_table(
        spark, "policy_split", [renewals_path(data_dir)],
        lambda: holdout_split(labelled_policies(spark, data_dir, impute=impute), "ID", 0.2, seed, by),
        variant=f"-{by or 'all'}-{seed}-{'filled' if impute else 'gaps'}")


def _model_root(spark: SparkSession, data_dir: str, name: str, settings) -> str:
    fp = data_fingerprint(spark, renewals_path(data_dir))
    tag = hashlib.sha1(repr(settings).encode()).hexdigest()[:10]
    return f"{workdir(spark)}/models/{name}-{fp}-{tag}"


def _pre(categorical, order="numeric_first") -> Preprocessor:
    return Preprocessor(numericCols=list(POLICY_NUMERICS), categoricalCols=list(categorical), order=order)


def fit_segment_scopes(split: DataFrame, params, label: str = "Premium", two_sided: bool = False) -> list[Scope]:
    """One preprocessor (fitted on all the segment's rows) and one model (training rows) per segment."""
    rows = split.where(F.col(SEGMENT).isNotNull())
    pres = _pre(POLICY_CATEGORICALS).fit_by_group(rows, SEGMENT)
    jobs = [(str(seg), rows.where((F.col(SEGMENT) == seg) & ~F.col("is_test")), pre, params, label, two_sided)
            for seg, pre in sorted(pres.items())]
    return fit_scopes(jobs)


def fit_pooled_scope(split: DataFrame, params, with_segment: bool = True, label: str = "Premium",
                     two_sided: bool = False) -> Scope:
    cats = ([SEGMENT] if with_segment else []) + POLICY_CATEGORICALS
    pre = _pre(cats, "categorical_first" if with_segment else "numeric_first").fit(split)
    return fit_scopes([("pooled", split.where(~F.col("is_test")), pre, params, label, two_sided)])[0]


def score_by_scope(scopes: list[Scope], rows: DataFrame, keep: list[str], route: str | None = SEGMENT) -> DataFrame:
    """Each row scored by its own segment's scope (or by the single pooled scope when route is None)."""
    if route is None:
        return scopes[0].score(rows, keep)
    parts = [s.score(rows.where(F.col(route) == F.lit(int(s.name))), keep) for s in scopes]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def score_every_row(scopes: list[Scope], rows: DataFrame, keep: list[str]) -> DataFrame:
    """Each row scored by its own segment's scope; NULL without a scope or with a category new to it."""
    known = [int(s.name) for s in scopes]
    unscored = rows.where(F.col(SEGMENT).isNull() | ~F.col(SEGMENT).isin(known))
    for s in scopes:
        unscored = unscored.unionByName(rows.where((F.col(SEGMENT) == int(s.name)) & ~s.preprocessor.seen()))
    return score_by_scope(scopes, rows, keep).unionByName(
        unscored.select(*keep, F.lit(None).cast("double").alias("prediction")))


def holdout_report(split: DataFrame, scored_test: DataFrame, named: bool = True, overall: bool = True,
                   r2: bool = True) -> DataFrame:
    """Train counts and test metrics per segment (by name, with 'All', or by code)."""
    if named:
        label = segment_name(SEGMENT)
        tr = split.where(~F.col("is_test")).select(label.alias("segment"))
        te = scored_test.select(label.alias("segment"), F.col("y"), F.col("prediction").alias("p"))
        if overall:
            tr, te = with_overall(tr, F.col("segment")), with_overall(te, F.col("segment"))
        key = "segment"
    else:
        tr = split.where(~F.col("is_test")).select(SEGMENT)
        te = scored_test.select(SEGMENT, "y", F.col("prediction").alias("p"))
        key = SEGMENT
    n_train = tr.groupBy(key).agg(F.count(F.lit(1)).alias("n_train"))
    mets = M.metrics_by_group(te, key, "y", "p", r2=r2).withColumnRenamed("n", "n_test")
    out = n_train.join(mets, key, "full_outer").select(
        key, F.coalesce("n_train", F.lit(0)).alias("n_train"), F.coalesce("n_test", F.lit(0)).alias("n_test"),
        "mse", "mae", *(["r2"] if r2 else []), "hit10")
    if named:
        out = out.where(F.col("segment").isin(NAMED_SEGMENTS + ["All"]))
    return out.where(F.col(key).isNotNull())


def _test_rows(split: DataFrame) -> DataFrame:
    return split.where(F.col("is_test")).withColumn("y", F.col("Premium"))


def _segment_models(spark: SparkSession, data_dir: str, name: str, params) -> list[Scope]:
    """One model per segment, trained once per input snapshot and settings, then loaded."""
    root = _model_root(spark, data_dir, name, params)
    if not path_exists(spark, f"{root}/manifest"):
        save_scopes(spark, fit_segment_scopes(policy_split(spark, data_dir, SEGMENT), params), root)
    return load_scopes(spark, root)


def segment_price_models(spark: SparkSession, data_dir: str, rounds: int = JOB_ROUNDS) -> list[Scope]:
    """The boosted price model of each segment."""
    return _segment_models(spark, data_dir, "segment_boosted", with_rounds(SEGMENT_BOOSTING, rounds))


def segment_forests(spark: SparkSession, data_dir: str, trees: int = JOB_TREES) -> list[Scope]:
    """The random forest of each segment."""
    return _segment_models(spark, data_dir, "segment_forest", with_rounds(POLICY_FOREST, trees=trees))


def pooled_price_model(spark: SparkSession, data_dir: str, rounds: int = JOB_ROUNDS) -> Scope:
    """The pooled boosted model (segment as a feature), trained once per input snapshot and budget."""
    params = with_rounds(POOLED_BOOSTING, rounds)
    root = _model_root(spark, data_dir, "pooled_boosted", params)
    if not path_exists(spark, f"{root}/manifest"):
        save_scopes(spark, [fit_pooled_scope(policy_split(spark, data_dir, None), params)], root)
    return load_scopes(spark, root)[0]


def _write_report(spark: SparkSession, name: str, report: DataFrame) -> DataFrame:
    out = run_dir(spark, name) + "/metrics"
    report.write.parquet(out)
    return spark.read.parquet(out)


def train_segment_price_models(spark: SparkSession, data_dir: str, rounds: int = JOB_ROUNDS) -> DataFrame:
    """Per segment: preprocessor + boosted model (rate 0.01, depth 6, child weight 5), saved; test metrics."""
    scopes = segment_price_models(spark, data_dir, rounds)
    split = policy_split(spark, data_dir, SEGMENT)
    scored = score_by_scope(scopes, _test_rows(split), ["ID", SEGMENT, "y"])
    report = holdout_report(split, scored, named=False)
    return _write_report(spark, "train_segment_price_models", report)


def train_pooled_price_model(spark: SparkSession, data_dir: str, rounds: int = JOB_ROUNDS) -> DataFrame:
    """One boosted model with the segment as a feature; test metrics per segment and 'All'."""
    scope = pooled_price_model(spark, data_dir, rounds)
    split = policy_split(spark, data_dir, None)
    scored = scope.score(_test_rows(split), ["ID", SEGMENT, "y"])
    return holdout_report(split, scored)


def _pooled_job(spark, data_dir, name, params, with_segment=True, impute=True, two_sided=False, save=False):
    split = policy_split(spark, data_dir, None, impute)
    scope = fit_pooled_scope(split, params, with_segment=with_segment, two_sided=two_sided)
    if save:
        save_scopes(spark, [scope], run_dir(spark, name) + "/models")
    scored = scope.score(_test_rows(split), ["ID", SEGMENT, "y"])
    return holdout_report(split, scored, r2=False), scope, split


def fit_boosted_with_missing(spark: SparkSession, data_dir: str, rounds: int = JOB_ROUNDS) -> DataFrame:
    """Pooled boosted model that keeps gaps: missing numbers may go to either side of a split."""
    report, _, _ = _pooled_job(spark, data_dir, "fit_boosted_with_missing", with_rounds(POOLED_BOOSTING, rounds),
                               with_segment=False, impute=False, two_sided=True)
    return report


def fit_boosted_default_preset(spark: SparkSession, data_dir: str, rounds: int = JOB_ROUNDS) -> DataFrame:
    """Pooled boosted baseline with library-default settings (rate 0.3, depth 6), segment not a feature."""
    report, _, _ = _pooled_job(spark, data_dir, "fit_boosted_default_preset", with_rounds(DEFAULT_BOOSTING, rounds),
                               with_segment=False)
    return report


def leaf_limited_pooled(spark: SparkSession, data_dir: str, rounds: int = JOB_ROUNDS):
    """Pooled leaf-limited model (trained once per input and budget, then loaded) and its split."""
    params = with_rounds(LEAF_LIMITED_BOOSTING, rounds)
    split = policy_split(spark, data_dir, None)
    root = _model_root(spark, data_dir, "leaf_limited_pooled", params)
    if not path_exists(spark, f"{root}/manifest"):
        save_scopes(spark, [fit_pooled_scope(split, params)], root)
    return load_scopes(spark, root)[0], split


def leaf_limited_by_segment(spark: SparkSession, data_dir: str, rounds: int = JOB_ROUNDS):
    scopes = _segment_models(spark, data_dir, "leaf_limited_segment", with_rounds(LEAF_LIMITED_BOOSTING, rounds))
    return scopes, policy_split(spark, data_dir, SEGMENT)


def fit_leaf_limited_pooled(spark: SparkSession, data_dir: str, rounds: int = JOB_ROUNDS) -> DataFrame:
    """Pooled boosting with small trees (at most 31 leaves), rate 0.05, feature fraction 0.9; saved."""
    scope, split = leaf_limited_pooled(spark, data_dir, rounds)
    return holdout_report(split, scope.score(_test_rows(split), ["ID", SEGMENT, "y"]), r2=False)


def fit_leaf_limited_by_segment(spark: SparkSession, data_dir: str, rounds: int = JOB_ROUNDS) -> DataFrame:
    """One small-tree boosted model per segment; saved per segment; test metrics with 'All'."""
    scopes, split = leaf_limited_by_segment(spark, data_dir, rounds)
    scored = score_by_scope(scopes, _test_rows(split), ["ID", SEGMENT, "y"])
    return holdout_report(split, scored, r2=False)


def fit_forest_pooled(spark: SparkSession, data_dir: str, trees: int = JOB_TREES) -> DataFrame:
    """Pooled random forest (bootstrap, depth 15, 2 rows per leaf, sqrt features) with the segment as a feature."""
    report, _, _ = _pooled_job(spark, data_dir, "fit_forest_pooled", with_rounds(POLICY_FOREST, trees=trees))
    return report


def fit_forest_by_segment(spark: SparkSession, data_dir: str, trees: int = JOB_TREES) -> DataFrame:
    """One random forest per segment on its own preprocessor; test metrics with 'All'."""
    split = policy_split(spark, data_dir, SEGMENT)
    scored = score_by_scope(segment_forests(spark, data_dir, trees), _test_rows(split), ["ID", SEGMENT, "y"])
    return holdout_report(split, scored, r2=False)


def policies_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model inputs of every policy, stored by segment: a model reads the policies of its own segment alone."""
    return stored_table(
        spark, "policies_by_segment", [renewals_path(data_dir)],
        lambda: load_policy_features(spark, data_dir).select("ID", SEGMENT, "Premium", *POLICY_NUMERICS, *POLICY_CATEGORICALS),
        partition_by=SEGMENT)


def predict_by_segment(spark: SparkSession, data_dir: str, rounds: int = JOB_ROUNDS) -> DataFrame:
    """Every policy scored by its own segment's saved preprocessor and model (NULL when it has none)."""
    scopes = segment_price_models(spark, data_dir, rounds)
    return score_every_row(scopes, policies_by_segment(spark, data_dir), ["ID", SEGMENT, "Premium"])
