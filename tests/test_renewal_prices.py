from pyspark.sql import functions as F
from premia.plans import contract_models
from premia.plans.policy_jobs import collapse_renewals
from tests.helpers import data_dir, same_rows, spark_pdf

ROUNDS = 10
SF = "sf0.01"


def test_every_contract_period_is_priced_or_says_why(spark):
    folder = data_dir(SF)
    got = contract_models.price_contract_register(spark, folder, "2024-05-15", rounds=ROUNDS).cache()
    register = contract_models.load_register(spark, folder)
    same_rows(spark_pdf(got.select("layout", "OBJECT_ID", "INSR_BEGIN", "INSR_END", "PREMIUM")),
              spark_pdf(register.select("layout", "OBJECT_ID", "INSR_BEGIN", "INSR_END", "PREMIUM")))
    assert got.where(F.col("expected").isNull() != F.col("error").isNotNull()).isEmpty()
    assert not got.where("PREMIUM is null and expected is not null").isEmpty()
    errors = got.where("PREMIUM is not null and expected is not null").agg(
        F.avg(F.pow(F.col("PREMIUM") - F.col("expected"), 2)), F.var_pop("PREMIUM")).first()
    assert errors[0] < errors[1]
