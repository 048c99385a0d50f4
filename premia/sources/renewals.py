"""Policy renewal deliveries: read, de-duplicate, type and quarantine.

A delivery line is identified by (source_file, line_no).  The same line can be
delivered twice (an exact copy); it counts once.  A line whose renewal date is
not a real day/month/year date cannot be placed in time, so it is kept aside in
a quarantine table rather than silently dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from premia.functions.dates import parse_date_dmy
from premia.sources.delimited import read_delimited

DELIVERY_KEY = ["source_file", "line_no"]
DATE_COLUMNS = [
    "Date_start_contract", "Date_last_renewal", "Date_next_renewal", "Date_birth", "Date_driving_licence",
]

# Delivered layout of a renewal line (dates as text).
RAW_SCHEMA = T.StructType([
    T.StructField("ID", T.LongType()),
    T.StructField("Date_start_contract", T.StringType()),
    T.StructField("Date_last_renewal", T.StringType()),
    T.StructField("Date_next_renewal", T.StringType()),
    T.StructField("Date_birth", T.StringType()),
    T.StructField("Date_driving_licence", T.StringType()),
    T.StructField("Distribution_channel", T.StringType()),
    T.StructField("Seniority", T.IntegerType()),
    T.StructField("Policies_in_force", T.IntegerType()),
    T.StructField("Max_policies", T.IntegerType()),
    T.StructField("Max_products", T.IntegerType()),
    T.StructField("Lapse", T.IntegerType()),
    T.StructField("Date_lapse", T.StringType()),
    T.StructField("Payment", T.IntegerType()),
    T.StructField("Premium", T.DoubleType()),
    T.StructField("Cost_claims_year", T.DoubleType()),
    T.StructField("N_claims_year", T.IntegerType()),
    T.StructField("N_claims_history", T.IntegerType()),
    T.StructField("R_Claims_history", T.DoubleType()),
    T.StructField("Type_risk", T.IntegerType()),
    T.StructField("Area", T.IntegerType()),
    T.StructField("Second_driver", T.IntegerType()),
    T.StructField("Year_matriculation", T.IntegerType()),
    T.StructField("Power", T.IntegerType()),
    T.StructField("Cylinder_capacity", T.IntegerType()),
    T.StructField("Value_vehicle", T.DoubleType()),
    T.StructField("N_doors", T.IntegerType()),
    T.StructField("Type_fuel", T.StringType()),
    T.StructField("Length", T.DoubleType()),
    T.StructField("Weight", T.IntegerType()),
])
RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]


def read_renewals(spark: SparkSession, path: str) -> DataFrame:
    """Read renewal deliveries stored as Parquet (one row per delivered line)."""
    return spark.read.parquet(path)


def read_renewals_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read semicolon-separated renewal CSV files with a header; empty and NA are missing.

    Columns are found by their names in each file's header.  Fields may hold
    quoted separators, doubled quotes and line breaks.  The delivery file becomes
    ``source_file`` and the line where a record begins ``line_no``.  Large files
    are read by many tasks.
    """
    read = read_delimited(spark, path, RAW_COLUMNS)
    typed = [F.when(~F.col(f.name).isin("", "NA"), F.col(f.name)).try_cast(f.dataType).alias(f.name)
             for f in RAW_SCHEMA.fields]
    return read.select(*typed, *DELIVERY_KEY)


def drop_redeliveries(df: DataFrame) -> DataFrame:
    """Count every delivered line once: copies share (source_file, line_no)."""
    return df.dropDuplicates(DELIVERY_KEY)


def typed_renewals(df: DataFrame) -> DataFrame:
    """Parse the five contract dates (day/month/year, padding optional); invalid text is NULL."""
    out = df
    for c in DATE_COLUMNS:
        out = out.withColumn(c, parse_date_dmy(F.col(c)))
    return out


def split_valid_renewals(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed rows with a valid renewal date, quarantined rows with the raw text and a reason).

    Works on de-duplicated delivered rows.  Both parts come from one scan.
    """
    flagged = df.withColumn("_renewal_ok", renewal_date_ok())
    valid = typed_renewals(flagged.where("_renewal_ok")).drop("_renewal_ok")
    return valid, quarantine_rows(flagged.where(~F.col("_renewal_ok")))


def renewal_date_ok() -> Column:
    """True where the delivered renewal date is a real day/month/year date."""
    return parse_date_dmy(F.col("Date_last_renewal")).isNotNull()


def quarantine_rows(df: DataFrame) -> DataFrame:
    """Quarantine layout of rows already known to lack a valid renewal date: raw text and a reason."""
    return df.select(
        "source_file", "line_no", "ID",
        F.col("Date_last_renewal").alias("raw_Date_last_renewal"),
        F.when(F.col("Date_last_renewal").isNull(), "missing renewal date")
        .otherwise("invalid renewal date").alias("reason"),
    )


def ingest_renewals(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Raw deliveries -> (typed renewal table, quarantine), copies removed."""
    deduped = drop_redeliveries(raw.select(*RAW_COLUMNS, *DELIVERY_KEY))
    return split_valid_renewals(deduped)


def write_ingested(valid: DataFrame, quarantine: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write the typed table and its quarantine as Parquet; returns both paths."""
    table, held = f"{out_dir}/renewals", f"{out_dir}/quarantine"
    valid.write.mode("errorifexists").parquet(table)
    quarantine.write.mode("errorifexists").parquet(held)
    return table, held
