"""Watching saved price models: does their error grow with newer deliveries?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from premia.operators.metrics import rel_error
from premia.plans.policy_features import (
    derive_policy_columns, fill_gaps_as_trained, kept_renewals, load_policy_features, renewals_path,
)
from premia.plans.training import JOB_ROUNDS, policy_split, score_every_row, segment_price_models
from premia.presets import POLICY_FEATURE_COLUMNS, SEGMENT
from premia.session import run_dir

RENEWAL = ["source_file", "line_no", "renewal_month"]


def held_out_renewals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every kept renewal with a premium of the policies that the segment models did not train on.

    Features are derived from the renewal itself; a missing Length takes the
    mean over all policies, as in training.
    """
    held_out = policy_split(spark, data_dir, SEGMENT).where(F.col("is_test") & F.col(SEGMENT).isNotNull()).select("ID")
    renewals = kept_renewals(spark.read.parquet(renewals_path(data_dir)).join(held_out, "ID", "left_semi"))
    rows = derive_policy_columns(renewals.where(F.col("Premium").isNotNull())).select(
        "source_file", "line_no", F.trunc("Date_last_renewal", "month").alias("renewal_month"),
        *[F.col(c).cast(t).alias(c) for c, t in POLICY_FEATURE_COLUMNS])
    return fill_gaps_as_trained(rows, load_policy_features(spark, data_dir, impute=False))


def scored_renewals(spark: SparkSession, data_dir: str, rounds: int = JOB_ROUNDS) -> DataFrame:
    """Held-out renewals with the prediction of their own segment's saved model, null where it has none."""
    path = run_dir(spark, "held_out_renewals")
    held_out_renewals(spark, data_dir).write.parquet(path)
    return score_every_row(segment_price_models(spark, data_dir, rounds), spark.read.parquet(path),
                           [*RENEWAL, "ID", SEGMENT, "Premium"])


def model_error_by_delivery(spark: SparkSession, data_dir: str, rounds: int = JOB_ROUNDS) -> DataFrame:
    """Held-out error of each saved segment model per delivery file and renewal month.

    Rising errors in newer files show that the models need retraining.  ``n``
    counts renewals with a prediction, ``unscored`` those whose segment has no
    model or whose categories its preprocessor has not seen; the metrics are
    over the former and null if there are none.
    """
    y, p = F.col("Premium"), F.col("prediction")
    hit = F.when(p.isNotNull(), F.coalesce(rel_error(y, p) <= 0.1, F.lit(False)).cast("int"))
    return scored_renewals(spark, data_dir, rounds).groupBy("source_file", "renewal_month", SEGMENT).agg(
        F.count(p).alias("n"), F.count_if(p.isNull()).alias("unscored"), F.avg(F.pow(y - p, 2)).alias("mse"),
        F.avg(F.abs(y - p)).alias("mae"), (F.avg(hit) * 100).alias("hit10"))
