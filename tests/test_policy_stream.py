import os

import pytest
from pyspark.errors import StreamingQueryException

from premia.plans.policy_features import collapsed_policies
from premia.plans.policy_jobs import collapse_renewals
from premia.sources.renewals import RAW_SCHEMA
from premia.streaming import policy_stream
from premia.streaming.policy_stream import maintain_policy_table, policy_summaries, read_policy_table, start_policy_table
from tests.helpers import data_dir, same_rows, spark_pdf

SCHEMA = RAW_SCHEMA.simpleString()[7:-1].replace(":", " ").replace(",", ", ") + ", source_file string, line_no int"


def _deliver(spark, folder, rows):
    """Write one delivery file of made-up renewals: (ID, renewal date, premium, file, line)."""
    names = [*RAW_SCHEMA.names, "source_file", "line_no"]
    full = []
    for policy, date, premium, file, line in rows:
        known = {"ID": policy, "Date_last_renewal": date, "Premium": premium, "Type_risk": 3,
                 "source_file": file, "line_no": line}
        full.append(tuple(known.get(n) for n in names))
    spark.createDataFrame(full, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_late_and_repeated_lines_count_once_across_restarts(spark, tmp_path):
    source, table, checkpoint = (os.path.join(tmp_path, n) for n in ("in", "table", "checkpoint"))
    deliveries = [
        [(1, "1/3/2018", 100.0, "b", 1), (2, "05/06/2017", None, "b", 2), (3, "31/02/2018", 9.0, "b", 3)],
        [(1, "1/3/2016", 40.0, "a", 1), (1, "1/3/2018", 100.0, "b", 1)],
        [(1, "1/3/2016", 40.0, "a", 1), (2, "5/6/2017", 70.0, "c", 9), (None, "1/1/2015", 5.0, "c", 10)],
    ]
    for rows in deliveries:
        _deliver(spark, source, rows)
        start_policy_table(spark, source, table, checkpoint, files_per_trigger=1).awaitTermination()
        got = spark_pdf(read_policy_table(spark, table).drop("Date_last_renewal"))
        same_rows(got, spark_pdf(collapsed_policies(spark.read.parquet(source)).select(*got.columns)))
    rows = {r.ID: r for r in read_policy_table(spark, table).collect()}
    assert (rows[1].Date_last_renewal, rows[1].Premium, rows[1].n_renewals) == ("1/3/2018", 70.0, 2)
    assert (rows[2].source_file, rows[2].Premium, rows[2].n_renewals) == ("c", 70.0, 2)
    assert set(rows) == {None, 1, 2}


def test_streamed_table_equals_the_collapse_of_all_deliveries(spark):
    for folder in ("sf0.01", "odd"):
        same_rows(spark_pdf(maintain_policy_table(spark, data_dir(folder))),
                  spark_pdf(collapse_renewals(spark, data_dir(folder))))


def test_summaries_are_merged_level_by_level_also_after_a_failure(spark, tmp_path, monkeypatch):
    source, table, checkpoint = (os.path.join(tmp_path, n) for n in ("in", "table", "checkpoint"))
    run = lambda: start_policy_table(spark, source, table, checkpoint, files_per_trigger=1, fanout=2).awaitTermination()
    for i in range(7):
        _deliver(spark, source, [(i % 3, f"1/3/{2010 + i}", 10.0 * i, "f", i), (7, f"2/5/{2020 - i}", None, "g", i)])
    run()
    batches = len([n for n in os.listdir(table) if len(set(n.removeprefix("batches=").split("-"))) == 1])
    assert batches >= 7 and len(policy_summaries(table).folders(spark)) == bin(batches).count("1")

    # The next run fails within a merge, and the one after it takes over.
    whole = policy_stream.merged
    def fail(summaries):
        raise RuntimeError("made to fail")
    monkeypatch.setattr(policy_stream, "merged", fail)
    _deliver(spark, source, [(1, "1/3/2030", 500.0, "h", 1)])
    _deliver(spark, source, [(2, "1/3/2030", 700.0, "h", 2)])
    with pytest.raises(StreamingQueryException):
        run()
    monkeypatch.setattr(policy_stream, "merged", whole)
    run()
    got = spark_pdf(read_policy_table(spark, table).drop("Date_last_renewal"))
    same_rows(got, spark_pdf(collapsed_policies(spark.read.parquet(source)).select(*got.columns)))
    assert read_policy_table(spark, os.path.join(tmp_path, "nothing")).count() == 0
