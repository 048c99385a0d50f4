"""Renewal deliveries as text files."""

from tests.helpers import data_dir, same_rows, spark_pdf
from premia.plans.policy_features import policy_features
from premia.sources.renewals import RAW_COLUMNS, read_renewals_csv


def test_policies_from_text_files_equal_those_from_the_table(spark, tmp_path):
    raw = spark.read.parquet(f"{data_dir('sf0.001')}/policy_renewals.parquet").dropDuplicates(["source_file", "line_no"])
    files = raw.repartition(4, "source_file").sortWithinPartitions("source_file", "line_no")
    files.select(*reversed(RAW_COLUMNS), "source_file").write.partitionBy("source_file").option("sep", ";").option(
        "header", True).option("escape", '"').csv(f"{tmp_path}/files")
    same_rows(spark_pdf(policy_features(read_renewals_csv(spark, f"{tmp_path}/files"))), spark_pdf(policy_features(raw)))

