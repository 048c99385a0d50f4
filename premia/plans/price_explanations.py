"""Why a quote costs what it costs, and how prices move with each feature, from the saved segment models."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from premia.operators.running import with_running_total
from premia.operators.tree_paths import Leaf, base_value, contributions, mean_with_feature, reach_counts, read_leaves
from premia.operators.trees import Scope, with_rounds
from premia.plans import training as tr
from premia.plans.drift import feature_values
from premia.plans.quote_features import load_quotes, quote_features
from premia.presets import POLICY_CATEGORICALS, POLICY_NUMERICS, SEGMENT, SEGMENT_BOOSTING
from premia.session import run_dir
from premia.workers import send_by_value

FEATURES = sorted([*POLICY_NUMERICS, *POLICY_CATEGORICALS])
CURVE_STEPS = 20


def price_models_with_leaves(spark: SparkSession, data_dir: str, rounds: int) -> list[tuple[Scope, list[Leaf]]]:
    """Each segment's saved price model with its leaves, whose features are positions in ``FEATURES``."""
    scopes = tr.segment_price_models(spark, data_dir, rounds)
    root = tr._model_root(spark, data_dir, "segment_boosted", with_rounds(SEGMENT_BOOSTING, rounds))
    return [(s, read_leaves(spark, f"{root}/scope={s.name}/model", s.model.treeWeights,
                            [FEATURES.index(source) for _, _, source in s.preprocessor.slot_names()])) for s in scopes]


def explained_prices(scope: Scope, leaves: list[Leaf], quotes: DataFrame) -> DataFrame:
    """(quote_id, feature, premium, base, contribution, rank) of quotes whose categories the model knows."""
    send_by_value()
    base, names = base_value(leaves), np.array(FEATURES, dtype=object)

    def explain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                added = contributions(leaves, np.stack(batch["slots"]), len(names))
                # The names are in order, so a stable sort ranks equal contributions by name.
                order = np.argsort(-np.abs(added), axis=1, kind="stable")
                yield pd.DataFrame({
                    "quote_id": np.repeat(batch["quote_id"].to_numpy(), len(names)), "feature": names[order].ravel(),
                    "premium": np.repeat(batch["prediction"].to_numpy(), len(names)), "base": base,
                    "contribution": np.take_along_axis(added, order, axis=1).ravel(),
                    "rank": np.tile(np.arange(1, len(names) + 1), len(batch))})

    known = scope.with_features(quotes.where(scope.preprocessor.seen())).select("quote_id", "features")
    priced = scope.model.transform(known).select("quote_id", "prediction", vector_to_array("features").alias("slots"))
    return priced.mapInPandas(
        explain, "quote_id bigint, feature string, premium double, base double, contribution double, rank int")


def explain_quote_prices(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None,
                         rounds: int = tr.JOB_ROUNDS) -> DataFrame:
    """What each feature adds to or takes off the price of every quote that has one.

    ``base`` is the segment's price with no feature known, and ``contribution`` the
    feature's Shapley value: base and contributions sum to the premium.  ``rank``
    puts the features that matter most first.
    """
    quotes, path = quote_features(load_quotes(spark, data_dir), as_of).where("error is null"), run_dir(spark, "quotes_by_segment")
    quotes.write.parquet(path, partitionBy=SEGMENT)
    stored = spark.read.schema(quotes.schema).parquet(path)
    return reduce(DataFrame.unionByName, [
        explained_prices(scope, leaves, stored.where(F.col(SEGMENT) == int(scope.name)))
        for scope, leaves in price_models_with_leaves(spark, data_dir, rounds)])


def spread_values(rows: DataFrame, steps: int = CURVE_STEPS) -> DataFrame:
    """(Type_risk, feature, number): values of each numeric feature at evenly spaced ranks, smallest and largest included."""
    counted = feature_values(rows).where("number is not null").groupBy(SEGMENT, "feature", "number").agg(F.count(F.lit(1)).alias("n"))
    # Rank ceil(j * total / steps) lies at this value if j steps end here that did not end before.
    steps_by = lambda upto: F.floor(upto * steps / F.col("total"))
    upto, n = F.col("upto"), F.col("n")
    return with_running_total(counted, [SEGMENT, "feature"], ["number"], "n").where(
        (upto == n) | (steps_by(upto) > steps_by(upto - n))).select(SEGMENT, "feature", "number")


def response_curve(scope: Scope, leaves: list[Leaf], policies: DataFrame, numbers: dict[str, list[float]]) -> list[tuple]:
    """(Type_risk, feature, point, x, category, n_policies, mean_premium) of one segment's model."""
    counts, n = reach_counts(scope.with_features(policies), leaves), policies.count()
    fitted, slots_of = scope.preprocessor.fitted, {name: [] for name in FEATURES}
    for slot, _, source in scope.preprocessor.slot_names():
        slots_of[source].append(slot)
    width, rows = scope.preprocessor.width(), []
    for i, name in enumerate(FEATURES):
        if name in fitted["numeric"]:
            k = fitted["numeric"].index(name)
            points = [(x, None) for x in sorted(numbers.get(name, []))]
            values = [[(x - fitted["means"][k]) / fitted["stds"][k]] for x, _ in points]
        else:
            points = [(None, category) for category in fitted["vocab"][name]]
            values = np.eye(len(points))
        if not points or not n:
            continue
        slots = np.zeros((len(points), width))
        slots[:, slots_of[name]] = values
        means = mean_with_feature(leaves, counts, n, i, slots)
        rows += [(int(scope.name), name, at, x, category, n, float(mean))
                 for at, ((x, category), mean) in enumerate(zip(points, means), 1)]
    return rows


def premium_response_curves(spark: SparkSession, data_dir: str, rounds: int = tr.JOB_ROUNDS) -> DataFrame:
    """Mean modelled premium of each segment if all its policies had the same value of a feature, others unchanged.

    A number is set to its values at 21 evenly spaced ranks (``x``), a category to each
    of its values (``category``).  One pass over the policies serves all curves of a
    segment: it counts how many policies reach each leaf of the model but for one feature.
    """
    policies, models = tr.policies_by_segment(spark, data_dir), price_models_with_leaves(spark, data_dir, rounds)
    priced = [policies.where((F.col(SEGMENT) == int(s.name)) & s.preprocessor.seen()) for s, _ in models]
    numbers: dict[int, dict[str, list[float]]] = {}
    for r in spread_values(reduce(DataFrame.unionByName, priced)).toLocalIterator():
        numbers.setdefault(r[SEGMENT], {}).setdefault(r.feature, []).append(r.number)
    rows = [row for (scope, leaves), own in zip(models, priced)
            for row in response_curve(scope, leaves, own, numbers.get(int(scope.name), {}))]
    return spark.createDataFrame(
        rows, "Type_risk int, feature string, point int, x double, category string, n_policies bigint, mean_premium double")
