"""Premium models on the contract register: boosted trees (rich table) and a forest (basic table)."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from premia.operators import metrics as M
from premia.operators.forest_parts import ROWS_PER_PART, fit_forest_parts, score_forest_parts
from premia.operators.materialize import materialize
from premia.operators.preprocess import Preprocessor
from premia.operators.split import holdout_split
from premia.operators.trees import Scope, fit_scope, with_rounds
from premia.plans.contract_features import (
    BASIC_COLUMNS, RICH_COLUMNS, build_contract_features, build_contract_features_basic, contract_paths, load_register,
    with_rich_features,
)
from premia.plans.training import JOB_ROUNDS
from premia.presets import CONTRACT_BASIC_SPEC, CONTRACT_FOREST, CONTRACT_RICH_SPEC, DEFAULT_BOOSTING, FeatureSpec
from premia.session import run_dir, workdir
from premia.sources.model_store import data_fingerprint, load_scopes, path_exists, save_scopes


def _split(rows: DataFrame, cols: list[str]) -> DataFrame:
    """``rows`` with ``is_test``; contract rows have no unique key of their own, so a hash of the content stands in."""
    keyed = rows.withColumn("row_key", F.xxhash64(*[F.col(c) for c in cols]))
    return materialize(holdout_split(keyed, "row_key", 0.2, 42, None))


def _fit(split: DataFrame, spec: FeatureSpec, params) -> Scope:
    pre = Preprocessor(numericCols=spec.numeric, categoricalCols=spec.categorical).fit(split)
    return fit_scope("all", split.where(~F.col("is_test")), pre, params, spec.label)


def _report(scored: DataFrame, split: DataFrame) -> DataFrame:
    n_train = split.where(~F.col("is_test")).agg(F.count(F.lit(1)).alias("n_train"))
    mets = scored.agg(F.count(F.lit(1)).alias("n_test"), *M.metric_aggs("y", "prediction", r2=False)[1:])
    return n_train.crossJoin(mets).select("n_train", "n_test", "mse", "mae", "hit10")


def contract_price_model(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None,
                         rounds: int = JOB_ROUNDS, split: DataFrame | None = None) -> Scope:
    """The boosted contract model: trained once per input snapshot, valuation year and budget, then loaded."""
    params = with_rounds(DEFAULT_BOOSTING, rounds)
    year = str(as_of or dt.date.today())[:4]
    tag = hashlib.sha1(repr((params, year)).encode()).hexdigest()[:10]
    fingerprint = data_fingerprint(spark, *contract_paths(data_dir).values())
    root = f"{workdir(spark)}/models/contract_boosted-{fingerprint}-{tag}"
    if not path_exists(spark, f"{root}/manifest"):
        split = _split(build_contract_features(spark, data_dir, as_of), RICH_COLUMNS) if split is None else split
        save_scopes(spark, [_fit(split, CONTRACT_RICH_SPEC, params)], root)
    return load_scopes(spark, root)[0]


def train_contract_price_model(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None,
                               rounds: int = JOB_ROUNDS) -> DataFrame:
    """Boosted trees (rate 0.3, depth 6) on the rich contract features; saved; test metrics."""
    split = _split(build_contract_features(spark, data_dir, as_of), RICH_COLUMNS)
    test = split.where(F.col("is_test")).withColumn("y", F.col(CONTRACT_RICH_SPEC.label))
    return _report(contract_price_model(spark, data_dir, as_of, rounds, split).score(test, ["row_key", "y"]), split)


def train_contract_forest(spark: SparkSession, data_dir: str, trees: int = CONTRACT_FOREST.trees,
                          rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """Forest of 100 trees, every feature per split, as deep as allowed, on the basic features; saved in parts."""
    split = _split(build_contract_features_basic(spark, data_dir), BASIC_COLUMNS)
    spec, root = CONTRACT_BASIC_SPEC, run_dir(spark, "train_contract_forest")
    pre = Preprocessor(numericCols=spec.numeric, categoricalCols=spec.categorical).fit(split)
    fit_forest_parts(split.where(~F.col("is_test")), "row_key", pre, with_rounds(CONTRACT_FOREST, trees=trees), spec.label,
                     f"{root}/model", rows_per_part)
    test = split.where(F.col("is_test")).withColumn("y", F.col(spec.label))
    return _report(score_forest_parts(test, f"{root}/model", ["row_key", "y"]), split)


def price_contract_register(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None,
                            rounds: int = JOB_ROUNDS) -> DataFrame:
    """Every period of the contract register with the premium that the saved contract model expects.

    Periods without a recorded premium are priced like any other.  ``expected`` is null,
    and ``error`` says why, where a feature is missing or a category is new to the model.
    """
    scope = contract_price_model(spark, data_dir, as_of, rounds)
    own = ["layout", "INSR_BEGIN", "INSR_END"]
    features = [*CONTRACT_RICH_SPEC.numeric, *CONTRACT_RICH_SPEC.categorical]
    missing = F.concat_ws(", ", *[F.when(F.col(c).isNull(), F.lit(c)) for c in features])
    path = run_dir(spark, "contract_periods")
    with_rich_features(load_register(spark, data_dir), as_of, own).withColumn("error", F.when(
        missing != "", F.concat(F.lit("missing: "), missing)).when(
        ~scope.preprocessor.seen(), F.lit("a category value was never seen by the model"))).write.parquet(path)
    rows, keep = spark.read.parquet(path), ["layout", "OBJECT_ID", "INSR_BEGIN", "INSR_END", "PREMIUM", "error"]
    priced = scope.score(rows.where("error is null"), keep).withColumnRenamed("prediction", "expected")
    unpriced = rows.where("error is not null").select(*keep, F.lit(None).cast("double").alias("expected"))
    return priced.unionByName(unpriced).select(*keep[:-1], "expected", "error")
