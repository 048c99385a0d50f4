import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from premia.operators.preprocess import Preprocessor, PreprocessorModel, long_slots
from premia.operators.split import epoch_batches, holdout_split, permuted
from premia.plans import preparation as pp
from tests.helpers import data_dir, duck, same_rows, spark_pdf

CASES = [
    (pp.standardize_policy_numerics, pp.STANDARDIZE_POLICY_NUMERICS_SQL),
    (pp.one_hot_policy_categoricals, pp.ONE_HOT_POLICY_CATEGORICALS_SQL),
    (pp.fit_policy_preprocessor, pp.FIT_POLICY_PREPROCESSOR_SQL),
    (pp.fit_preprocessor_by_segment, pp.FIT_PREPROCESSOR_BY_SEGMENT_SQL),
    (pp.feature_slot_names, pp.FEATURE_SLOT_NAMES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_equivalent_sql(spark, folder, job, sql):
    same_rows(spark_pdf(job(spark, data_dir(folder))), duck(sql, data_dir(folder)), rel=1e-7, abs_tol=1e-7)


def test_scaler_and_vocab_order(spark, tmp_path):
    df = spark.createDataFrame([(1.0, 5.0, 10, "b"), (2.0, 5.0, 2, None), (3.0, 5.0, 2, "a")],
                               "x double, c double, k int, s string")
    m = Preprocessor(numericCols=["x", "c"], categoricalCols=["k", "s"]).fit(df)
    assert [n for _, n, _ in m.slot_names()] == ["x", "c", "k_2", "k_10", "s_a", "s_b", "s_null"]
    vals = [r.v for r in df.select(m.slot_array().alias("v")).collect()]
    assert [round(v[0], 4) for v in vals] == [-1.2247, 0.0, 1.2247] and all(v[1] == 0.0 for v in vals)
    path = str(tmp_path / "pre")
    m.save(path)
    again = PreprocessorModel.load(path)
    assert [r.v for r in df.select(again.slot_array().alias("v")).collect()] == vals
    unseen = spark.createDataFrame([(1.0, 5.0, 7, "a")], "x double, c double, k int, s string")
    with pytest.raises(Exception):
        long_slots(m, unseen, ["x"]).collect()
    assert unseen.select(m.seen().alias("ok")).collect()[0].ok is False


def test_holdout_split_is_exact_and_stable(spark):
    f = spark.read.parquet(data_dir("sf0.01") + "/policy_renewals.parquet").select("ID", "Type_risk").distinct()
    for by in (None, "Type_risk"):
        a = holdout_split(f, "ID", 0.2, 42, by, out="t").toPandas()
        b = holdout_split(f.repartition(7).sortWithinPartitions("Type_risk"), "ID", 0.2, 42, by, out="t").toPandas()
        assert a.set_index(["ID", "Type_risk"]).sort_index().t.tolist() == b.set_index(["ID", "Type_risk"]).sort_index().t.tolist()
        groups = a.groupby("Type_risk", dropna=False) if by else [(None, a)]
        for _, sub in groups:
            assert sub.t.sum() == math.ceil(0.2 * len(sub))


def test_epoch_batches_cover_every_policy(spark):
    f = spark.range(1000).withColumnRenamed("id", "ID")
    e = epoch_batches(f, "ID", epochs=3, shards=4, size=64).toPandas()
    assert len(e) == 3000 and e.groupby("epoch").ID.nunique().eq(1000).all()
    assert e.groupby("ID").shard.nunique().eq(1).all()
    sizes = e.groupby(["epoch", "shard", "batch"]).size().reset_index(name="k")
    for _, sub in sizes.groupby(["epoch", "shard"]):
        assert (sub.sort_values("batch").k.iloc[:-1] == 64).all()
    orders = e.pivot_table(index="ID", columns="epoch", values="position")
    assert not (orders[1] == orders[2]).all()


def test_epoch_positions_have_no_gaps_and_need_one_numbering(spark, capsys):
    # Keys include zero, negatives and extremes of the long range.
    keys = list(range(-300, 2700, 3)) + [1, -(2 ** 63), 2 ** 63 - 1]
    f = spark.createDataFrame([(k,) for k in keys], "ID long")
    batches = lambda rows, epochs: epoch_batches(rows, "ID", epochs=epochs, shards=3, size=5, seed=7)
    got = batches(f, 4).toPandas().sort_values(["ID", "epoch"]).reset_index(drop=True)
    for _, rows in got.groupby(["epoch", "shard"]):
        assert sorted(rows.position) == list(range(len(rows))) and (rows.batch == rows.position // 5).all()
    assert got.groupby("ID").shard.nunique().eq(1).all() and not got.duplicated(["ID", "epoch"]).any()
    again = batches(f.repartition(7), 4).toPandas().sort_values(["ID", "epoch"]).reset_index(drop=True)
    assert again.equals(got)
    shuffles = []
    for epochs in (1, 50):
        batches(f, epochs).explain()
        shuffles.append(capsys.readouterr().out.count("Exchange"))
    assert shuffles[0] == shuffles[1] > 0


def test_permutations_are_one_to_one_and_even():
    for n in [*range(1, 60), 997, 4096, 4097]:
        found = permuted(np.arange(n), np.full(n, n), np.full(n, 9))
        assert sorted(found) == list(range(n))
    n, seeds = 20, np.arange(20_000)
    for number in (0, 7):
        places = permuted(np.full(len(seeds), number), np.full(len(seeds), n), seeds)
        assert np.abs(np.bincount(places, minlength=n) / 1000 - 1).max() < 0.15


def odd_categories(spark, n: int):
    """Made-up rows: text with nulls, the text "null", blanks and ``n`` other values, and a number of few values."""
    values = [None, "null", "", " x", "=", *[f"make {i}" for i in range(n)]]
    rows = [(i, float(i % 7) if i % 5 else None, v, i % 3) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "ID long, power double, make string, area int")


@pytest.mark.parametrize("order", ["numeric_first", "categorical_first"])
def test_looked_up_categories_fill_the_same_slots(spark, order):
    rows = odd_categories(spark, 20)
    model = Preprocessor(numericCols=["power"], categoricalCols=["make", "area"], order=order).fit(rows)
    dense = {r.ID: r.features.toArray().tolist() for r in model.with_missing(-9.0).transform(rows).collect()}
    sparse = model.with_sparse_slots(rows, "features", -9.0)
    assert sparse.columns == [*rows.columns, "features"]
    assert {r.ID: r.features.toArray().tolist() for r in sparse.collect()} == dense
    with pytest.raises(Exception, match="(?i)unseen label"):
        model.with_sparse_slots(rows.withColumn("make", F.lit("other")), "features", -9.0).collect()


def test_a_column_with_100000_values(spark):
    rows = odd_categories(spark, 100_000)
    model = Preprocessor(numericCols=["power"], categoricalCols=["make", "area"]).fit(rows)
    assert model.is_wide() and model.width() == 1 + 100_005 + 3
    found = model.transform(rows.where("ID IN (0, 1, 77777)")).orderBy("ID").collect()
    assert all(r.features.size == model.width() and r.features.numNonzeros() <= 3 for r in found)
    names = [name for _, name, _ in model.slot_names()]
    assert [names[max(i for i in r.features.indices if i <= 100_005)] for r in found] == ["make_null", "make_null", "make_make 77772"]
    assert found[0].features != found[1].features


def test_feature_slot_names_and_by_segment(spark):
    names = pp.feature_slot_names(spark, data_dir("sf0.001")).toPandas()
    assert set(names.scope) >= {"All", "1", "2", "3", "4"}
    long = pp.fit_preprocessor_by_segment(spark, data_dir("sf0.001")).toPandas()
    widths = names.groupby("scope").slot.count()
    per_policy = long.groupby(["Type_risk", "ID"]).slot.count().reset_index()
    for seg, sub in per_policy.groupby("Type_risk"):
        assert (sub.slot == widths[str(seg)]).all()
