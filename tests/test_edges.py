"""Values on edges, repeated values and missing groups."""

import os

import pandas as pd
import pytest

from premia.operators.explore import histogram
from premia.operators.quantiles import quantile_columns
from premia.plans import exploration
from premia.sources.model_store import data_fingerprint
from tests.helpers import data_dir


def test_value_on_a_lower_edge_counts_in_its_bin(spark):
    low, high, bins = 273.77, 451.32, 20
    edges = [low + (b - 1) * ((high - low) / bins) for b in range(1, bins + 1)]
    frame = spark.createDataFrame([("a", v) for v in [*edges, high]], "g string, v double")
    counts = {r.bin: r.n for r in histogram(frame, "v", "g", bins).collect()}
    assert counts == {b: 2 if b == bins else 1 for b in range(1, bins + 1)}


def test_quantiles_of_a_column_that_is_mostly_one_value(spark):
    values = [0.0] * 900 + [float(i) for i in range(1, 101)]
    frame = spark.createDataFrame([("g", v) for v in values], "g string, v double")
    found = quantile_columns(frame, ["g"], "v", {"half": 0.5, "most": 0.95}, small_group=10, accuracy=100).first()
    assert (found.half, found.most) == (0.0, pytest.approx(pd.Series(values).quantile(0.95)))


def test_null_segment_has_quantiles(spark, monkeypatch):
    rows = [(None, float(v)) for v in range(1, 102)] + [(1, 5.0)]
    frame = spark.createDataFrame(rows, "Type_risk int, Premium double")
    monkeypatch.setattr(exploration, "load_policy_features", lambda *_: frame)
    found = {(r.segment, r.q): r.premium for r in exploration.approx_premium_quantiles(spark, "").collect()}
    assert found[None, 0.5] == 51.0 and None not in found.values()


def test_fingerprint_follows_nested_files(spark, tmp_path):
    nested = tmp_path / "table" / "part=1"
    nested.mkdir(parents=True)
    (nested / "x").write_text("abc")
    before = data_fingerprint(spark, str(tmp_path / "table"))
    (nested / "x").write_text("xyz")
    os.utime(nested / "x", (1, 1))
    assert data_fingerprint(spark, str(tmp_path / "table")) != before


def test_late_quotes_are_priced_and_copies_only_once(spark, tmp_path):
    from premia.plans.training import segment_price_models
    from premia.streaming.quote_stream import read_priced, start_quote_pricing

    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    quotes = spark.read.parquet(f"{data_dir('sf0.001')}/quote_requests.parquet").dropDuplicates(["quote_id"]).limit(3).cache()
    ids = sorted(r.quote_id for r in quotes.collect())
    scopes = segment_price_models(spark, data_dir("sf0.001"), rounds=2)

    def arrive(quote_id, received):
        from pyspark.sql import functions as F
        quotes.where(f"quote_id = {quote_id}").withColumn(
            "received_at", F.lit(received).cast(quotes.schema["received_at"].dataType)).coalesce(1).write.mode("append").parquet(source)
        start_quote_pricing(spark, source, scopes, out, str(tmp_path / "checkpoint"), "2020-01-01").awaitTermination()

    arrive(ids[0], "2020-01-01 00:00:00")
    arrive(ids[1], "2020-06-30 00:00:00")
    arrive(ids[2], "2020-03-29 00:00:00")
    arrive(ids[0], "2020-07-01 00:00:00")
    assert sorted(r.quote_id for r in read_priced(spark, out).collect()) == ids
