import pytest

from premia.plans import policy_jobs as pj
from tests.helpers import data_dir, duck, same_rows, spark_pdf

CASES = [
    (pj.ingest_policy_renewals, pj.INGEST_POLICY_RENEWALS_SQL),
    (pj.build_policy_features, pj.BUILD_POLICY_FEATURES_SQL),
    (pj.collapse_renewals, pj.COLLAPSE_RENEWALS_SQL),
    (pj.impute_fuel_mode, pj.IMPUTE_FUEL_MODE_SQL),
    (pj.exclude_categories, pj.EXCLUDE_CATEGORIES_SQL),
    (pj.age_driving_interaction, pj.AGE_DRIVING_INTERACTION_SQL),
    (pj.risk_door_cross, pj.RISK_DOOR_CROSS_SQL),
    (pj.decode_policy_labels, pj.DECODE_POLICY_LABELS_SQL),
    (pj.quarantine_summary, pj.QUARANTINE_SUMMARY_SQL),
    (pj.premium_drift_by_month, pj.PREMIUM_DRIFT_BY_MONTH_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_equivalent_sql(spark, folder, job, sql):
    same_rows(spark_pdf(job(spark, data_dir(folder))), duck(sql, data_dir(folder)))


def test_quarantine_keeps_invalid_dates(spark):
    from premia.sources.renewals import ingest_renewals
    raw = spark.read.parquet(data_dir("odd") + "/policy_renewals.parquet")
    valid, held = ingest_renewals(raw)
    n_distinct = raw.select("source_file", "line_no").distinct().count()
    assert valid.count() + held.count() == n_distinct
    assert held.where("reason IS NULL OR source_file IS NULL OR line_no IS NULL").count() == 0


def test_quarantine_summary_on_built_rows(spark, tmp_path):
    # Made-up delivery lines: a copied bad line, impossible and malformed dates, a blank date.
    rows = [
        ("a.csv", 1, 10, "05/01/2020"), ("a.csv", 2, 11, "31/02/2020"), ("a.csv", 2, 11, "31/02/2020"),
        ("a.csv", 3, 12, "2020-01-05"), ("a.csv", 4, 12, None), ("b.csv", 1, 13, "1/1/2021"),
        ("b.csv", 2, 14, " 01/01/2021"), ("b.csv", 3, 14, "00/01/2021"),
    ]
    spark.createDataFrame(rows, "source_file string, line_no int, ID long, Date_last_renewal string") \
        .write.parquet(str(tmp_path / "policy_renewals.parquet"))
    got = {(r.source_file, r.reason): (r.n_lines, r.n_policies)
           for r in pj.quarantine_summary(spark, str(tmp_path)).collect()}
    assert got == {
        ("a.csv", "invalid renewal date"): (2, 2),
        ("a.csv", "missing renewal date"): (1, 1),
        ("b.csv", "invalid renewal date"): (2, 1),
    }


def test_premium_drift_on_built_rows(spark, tmp_path):
    # Made-up renewal lines: a copied line, a missing premium, a missing channel and a bad date.
    from pyspark.sql import types as T

    from premia.sources.renewals import RAW_SCHEMA
    names = [f.name for f in RAW_SCHEMA.fields]
    base = dict.fromkeys(names)

    def line(file, no, pid, date, channel, premium):
        r = dict(base, ID=pid, Date_last_renewal=date, Distribution_channel=channel, Premium=premium)
        return tuple(r[n] for n in names) + (file, no)

    rows = [
        line("a", 1, 1, "03/01/2020", "0", 100.0), line("a", 1, 1, "03/01/2020", "0", 100.0),
        line("a", 2, 2, "28/01/2020", "0", 300.0), line("a", 3, 3, "15/01/2020", "0", None),
        line("a", 4, 4, "15/02/2020", None, 50.0), line("a", 5, 5, "99/02/2020", "1", 70.0),
    ]
    schema = T.StructType(RAW_SCHEMA.fields + [T.StructField("source_file", T.StringType()),
                                               T.StructField("line_no", T.IntegerType())])
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "policy_renewals.parquet"))
    got = {(str(r.renewal_month), r.Distribution_channel): (r.n_renewals, r.n_priced, r.mean_premium,
                                                             r.min_premium, r.max_premium)
           for r in pj.premium_drift_by_month(spark, str(tmp_path)).collect()}
    assert got == {("2020-01-01", "0"): (3, 2, 200.0, 100.0, 300.0), ("2020-02-01", None): (1, 1, 50.0, 50.0, 50.0)}
