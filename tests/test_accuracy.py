"""Held-out accuracy of the training jobs, against predicting the mean of the training rows."""

import pytest
from pyspark.sql import functions as F

from premia.functions.labels import SEGMENT_NAMES
from premia.plans import contract_models, explain, training
from premia.presets import SEGMENT
from tests.helpers import data_dir

SF = "sf0.01"
SMALL = {"Agricultural Vehicle"}

#: Job, whether it splits by segment, and segments that it is known not to learn: the smallest one in pooled
#: models, and more where the segment is no feature.
JOBS = [
    (training.train_pooled_price_model, False, SMALL),
    (training.fit_leaf_limited_by_segment, True, set()),
    (training.fit_forest_by_segment, True, set()),
    (training.fit_leaf_limited_pooled, False, SMALL),
    (training.fit_forest_pooled, False, SMALL),
    (training.fit_boosted_with_missing, False, SMALL | {"Van"}),
    (training.fit_boosted_default_preset, False, SMALL | {"Van", "Motorbike"}),
]


@pytest.mark.parametrize("job, by_segment, unlearned", JOBS, ids=[job.__name__ for job, *_ in JOBS])
def test_models_beat_the_training_mean(spark, job, by_segment, unlearned):
    report = job(spark, data_dir(SF)).toPandas().set_index("segment").mse
    rows = training.policy_split(spark, data_dir(SF), SEGMENT if by_segment else None).toPandas()
    rows["segment"] = rows[SEGMENT].map(SEGMENT_NAMES)
    means = rows[~rows.is_test].groupby("segment").Premium.mean()
    test = rows[rows.is_test & rows.segment.notna()]
    baseline = ((test.Premium - test.segment.map(means)) ** 2).groupby(test.segment).mean()
    baseline["All"] = ((test.Premium - rows[~rows.is_test].Premium.mean()) ** 2).mean()
    assert set(report.index) == set(baseline.index)
    assert {segment for segment in report.index if report[segment] >= baseline[segment]} <= unlearned


def test_contract_models_beat_the_training_mean(spark):
    for job, features in ((lambda: contract_models.train_contract_price_model(spark, data_dir(SF), "2024-05-15"),
                           contract_models.build_contract_features(spark, data_dir(SF), "2024-05-15")),
                          (lambda: contract_models.train_contract_forest(spark, data_dir(SF), trees=10),
                           contract_models.build_contract_features_basic(spark, data_dir(SF)))):
        report = job().first()
        n, variance = features.agg(F.count("PREMIUM"), F.var_pop("PREMIUM")).first()
        assert report.n_train + report.n_test == n and report.mse < 0.9 * variance


def test_importances_are_ranked_overall_and_by_kind(spark):
    ranks = explain.rank_importances(spark, data_dir(SF), rounds=10).toPandas()
    assert set(ranks.ranking) == {"all", "numeric", "categorical"}
    for _, group in ranks.groupby("ranking"):
        assert group.sort_values("rank").importance.is_monotonic_decreasing and sorted(group["rank"]) == list(range(1, len(group) + 1))
