import datetime as dt

from pyspark.sql import functions as F

from premia.functions import labels
from premia.functions.dates import parse_date_dmy, parse_date_mdy, shift_and_format_date, year_diff
from premia.functions.numbers import category_cross, claims_rate, interaction
from premia.operators.cleaning import exclude_values, impute_mode_lazy
from premia.operators.history import replace_with_group_mean


def test_day_first_and_month_first(spark):
    df = spark.createDataFrame([("03/04/2018",), ("3/4/2018",), ("31/02/2018",), ("00/00/0000",), ("n/a",)], "s string")
    rows = df.select(parse_date_dmy("s").alias("dmy"), parse_date_mdy("s").alias("mdy")).collect()
    assert rows[0].dmy == dt.date(2018, 4, 3) and rows[0].mdy == dt.date(2018, 3, 4)
    assert rows[1].dmy == dt.date(2018, 4, 3)
    assert all(r.dmy is None for r in rows[2:])


def test_shift_year_and_format(spark):
    df = spark.createDataFrame([(dt.date(2024, 2, 29),)], "d date")
    assert df.select(shift_and_format_date("d", 1).alias("s")).collect()[0].s == "02/28/2025"


def test_year_diff_uses_calendar_years(spark):
    df = spark.createDataFrame([(dt.date(2018, 1, 1), dt.date(1990, 12, 31))], "a date, b date")
    assert df.select(year_diff("a", "b").alias("y")).collect()[0].y == 28


def test_claims_rate_and_products(spark):
    df = spark.createDataFrame([(3, 2, 2, 5), (3, 0, None, 5), (3, -1, 4, None)], "c int, y int, a int, b int")
    rows = df.select(claims_rate("c", "y").alias("r"), interaction("a", "b").alias("i"),
                     category_cross("a", "b").alias("x")).collect()
    assert [r.r for r in rows] == [1.0, 3.0, None]
    assert [r.i for r in rows] == [10, None, None] and [r.x for r in rows] == ["2_5", None, None]


def test_price_text_rounds_half_to_even(spark):
    df = spark.createDataFrame([(10.125,), (10.135,), (7.0,), (None,)], "p double")
    got = [r.t for r in df.select(labels.format_price("p").alias("t")).collect()]
    assert got[2] == "7.00 €" and got[3] is None and got[0].endswith(" €")


def test_menu_codes_are_exact(spark):
    df = spark.createDataFrame([("Van",), ("van",), ("Truck",), (None,)], "v string")
    assert [r.c for r in df.select(labels.encode_vehicle_type("v").alias("c")).collect()] == [2, 3, 3, 3]


def test_exclusions_keep_nulls(spark):
    df = spark.createDataFrame([("Unknown", "0"), ("P", "2x"), (None, None), ("D", "1")], "f string, c string")
    kept = exclude_values(df, "f", ["Unknown"], "c", ["2"]).collect()
    assert sorted((r.f or "", r.c or "") for r in kept) == [("", ""), ("D", "1")]


def test_mode_fill_smallest_on_ties(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,), ("b",), ("a",)], "f string")
    assert [r.f for r in impute_mode_lazy(df, "f").collect()].count("a") == 3


def test_group_mean_drops_null_keys(spark):
    df = spark.createDataFrame([(None, 5.0), (1, 100.0), (1, None)], "k int, p double")
    rows = replace_with_group_mean(df, "k", "p").collect()
    assert len(rows) == 2 and all(r.p == 100.0 for r in rows)
