import datetime as dt

import pytest
from pyspark.sql import types as T

from premia.plans.policy_features import (
    COLLAPSED_POLICIES_SQL, POLICY_FEATURES_SQL, collapsed_policies, load_policy_features, policy_features,
)
from premia.presets import POLICY_FEATURE_COLUMNS
from premia.sources.renewals import RAW_SCHEMA
from tests.helpers import data_dir, duck, same_rows, spark_pdf


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_policy_features_match_equivalent_sql(spark, folder):
    got = spark_pdf(load_policy_features(spark, data_dir(folder)))
    want = duck(POLICY_FEATURES_SQL, data_dir(folder))
    same_rows(got, want)
    assert [f.dataType.simpleString() for f in load_policy_features(spark, data_dir(folder)).schema.fields] == [
        t for _, t in POLICY_FEATURE_COLUMNS
    ]


def _raw(spark, rows):
    base = {f.name: None for f in RAW_SCHEMA.fields}
    full = []
    for i, r in enumerate(rows):
        d = dict(base)
        d.update(source_file="f.csv", line_no=i + 2)
        d.update(r)
        full.append(d)
    schema = T.StructType(RAW_SCHEMA.fields + [T.StructField("source_file", T.StringType()),
                                               T.StructField("line_no", T.IntegerType())])
    return spark.createDataFrame([tuple(d[f.name] for f in schema.fields) for d in full], schema)


def test_collapse_keeps_latest_year_and_mean_premium(spark):
    raw = _raw(spark, [
        dict(ID=1, Date_last_renewal="1/5/2016", Premium=100.0, Power=1),
        dict(ID=1, Date_last_renewal="01/05/2017", Premium=200.0, Power=2),
        dict(ID=1, Date_last_renewal="1/5/2018", Premium=600.0, Power=3),
        dict(ID=1, Date_last_renewal="31/02/2019", Premium=10_000.0, Power=4),  # invalid date: ignored
    ])
    row = collapsed_policies(raw).collect()[0]
    assert row.Power == 3 and row.Premium == 300.0 and row.n_renewals == 3


def test_same_year_tie_takes_later_date_and_copies_count_once(spark):
    raw = _raw(spark, [
        dict(ID=7, Date_last_renewal="1/1/2018", Premium=100.0, Power=1),
        dict(ID=7, Date_last_renewal="1/12/2018", Premium=300.0, Power=2),
    ])
    copy = raw.limit(1)
    row = collapsed_policies(raw.unionByName(copy)).collect()[0]
    assert row.Power == 2 and row.Premium == 200.0 and row.n_renewals == 2
    assert row.Date_last_renewal == dt.date(2018, 12, 1)


def test_null_premiums_and_length_mean(spark):
    raw = _raw(spark, [
        dict(ID=1, Date_last_renewal="1/1/2018", Premium=None, Length=4.0, Type_risk=3),
        dict(ID=2, Date_last_renewal="1/1/2018", Premium=100.0, Length=5.0, Type_risk=3),
        dict(ID=3, Date_last_renewal="1/1/2017", Premium=None, Length=9.0, Type_risk=1),
        dict(ID=3, Date_last_renewal="1/1/2018", Premium=None, Length=None, Type_risk=1),
    ])
    rows = {r.ID: r for r in policy_features(raw).collect()}
    assert rows[1].Premium is None and rows[2].Premium == 100.0
    assert rows[3].Length == 4.5
    assert rows[3].Type_fuel == "Unknown" and rows[3].Distribution_channel == "nan"


def test_derived_years_and_accidents(spark):
    raw = _raw(spark, [
        dict(ID=1, Date_last_renewal="1/1/2018", Date_birth="31/12/1990", Date_driving_licence="5/5/2010",
             Date_start_contract="1/6/2018", Year_matriculation=2015, N_claims_history=3),
        dict(ID=2, Date_last_renewal="1/1/2018", Date_start_contract="1/6/2019", N_claims_history=3),
    ])
    rows = {r.ID: r for r in policy_features(raw).collect()}
    assert rows[1].Age == 28 and rows[1].Years_driving == 8 and rows[1].Years_on_road == 3
    assert rows[1].Years_on_policy == 0 and rows[1].accidents == 3.0
    assert rows[2].Years_on_policy == -1 and rows[2].accidents is None


def test_collapse_independent_of_partitioning(spark):
    raw = spark.read.parquet(data_dir("sf0.001") + "/policy_renewals.parquet")
    a = spark_pdf(collapsed_policies(raw).select("ID", "Premium", "line_no", "n_renewals"))
    b = spark_pdf(collapsed_policies(raw.repartition(13, "Premium").sortWithinPartitions("line_no"))
                  .select("ID", "Premium", "line_no", "n_renewals"))
    same_rows(a, b)


def test_collapse_equivalent_sql_counts(spark):
    got = collapsed_policies(spark.read.parquet(data_dir("odd") + "/policy_renewals.parquet"))
    want = duck(COLLAPSED_POLICIES_SQL, data_dir("odd"))
    assert got.count() == len(want)
