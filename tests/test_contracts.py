import pytest

from premia.functions.dates import duration_months, parse_date_mon_yy, season
from tests.helpers import data_dir, same_rows, spark_pdf


def test_date_and_calendar_helpers(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([("01-JAN-68",), ("01-jan-69",), ("31-Feb-13",), ("bad",)], "s string")
    got = [r.d for r in df.select(parse_date_mon_yy("s").alias("d")).collect()]
    assert [d.year if d else None for d in got] == [2068, 1969, None, None]
    months = spark.createDataFrame([(2,), (3,), (11,), (12,), (None,)], "m int")
    assert [r.s for r in months.select(season("m").alias("s")).collect()] == ["Winter", "Spring", "Autumn", "Winter", "Winter"]
    days = spark.createDataFrame([(15,), (16,), (364,)], "d int").select(
        duration_months(F.lit("2020-01-01").cast("date"), F.date_add(F.lit("2020-01-01").cast("date"), F.col("d"))).alias("m"))
    assert [r.m for r in days.collect()] == [0, 1, 12]
