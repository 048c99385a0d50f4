"""Commercial vehicle contract register: two file layouts stacked by column name.

The legacy file (about 1996-2010) has a BRANCH column and an integer PROD_YEAR;
the current file (2011 on) has SALES_CHANNEL and PROD_YEAR as text.  Column
order differs between the files, so they are aligned by name, never position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from premia.functions.dates import parse_date_mon_yy

# Register columns and their types after stacking.
REGISTER_COLUMNS = [
    ("OBJECT_ID", "bigint"), ("INSR_BEGIN", "string"), ("INSR_END", "string"), ("SEX", "string"),
    ("USAGE", "string"), ("TYPE_VEHICLE", "string"), ("MAKE", "string"), ("PROD_YEAR", "string"),
    ("SEATS_NUM", "int"), ("INSURED_VALUE", "double"), ("PREMIUM", "double"), ("BRANCH", "string"),
    ("SALES_CHANNEL", "string"),
]


def read_contract_files(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Read each layout's Parquet file and stack them by column name.

    ``paths`` maps a layout name ('legacy', 'current') to its path.  Exact
    copies inside one file count once; rows of different files never merge.
    """
    stacked = None
    for layout, path in paths.items():
        part = spark.read.parquet(path)
        stacked = _add_layout(part, layout) if stacked is None else stacked.unionByName(
            _add_layout(part, layout), allowMissingColumns=True)
    return stacked


def _add_layout(df: DataFrame, layout: str) -> DataFrame:
    cols = [F.lit(layout).alias("layout")]
    for name, typ in REGISTER_COLUMNS:
        cols.append((F.col(name) if name in df.columns else F.lit(None)).cast(typ).alias(name))
    return df.select(*cols).dropDuplicates()


def contract_register(stacked: DataFrame) -> DataFrame:
    """Typed register: period dates parsed, PROD_YEAR an integer (blank or junk NULL)."""
    return stacked.select(
        "layout", "OBJECT_ID",
        parse_date_mon_yy("INSR_BEGIN").alias("INSR_BEGIN"),
        parse_date_mon_yy("INSR_END").alias("INSR_END"),
        "SEX", "USAGE", "TYPE_VEHICLE", "MAKE",
        F.col("PROD_YEAR").try_cast("int").alias("PROD_YEAR"),
        "SEATS_NUM", "INSURED_VALUE", "PREMIUM", "BRANCH", "SALES_CHANNEL",
    )
