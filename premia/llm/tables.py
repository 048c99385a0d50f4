"""Intermediate tables in shared storage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from premia.session import run_dir

#: Rows of a membership table, with 64 marks each; the table has no more, however many ids it stands for.
MARK_ROWS = 1 << 17


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a fresh folder of the shared work folder, and read back.

    Later jobs read the files, so a lost executor costs no recomputation of
    what led to them, and Spark knows their true size when it plans joins.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _place(doc_id: Column) -> tuple[Column, Column]:
    """Row and mark of an id in a membership table."""
    spread = F.xxhash64(doc_id.cast("long"))
    return F.pmod(spread, F.lit(MARK_ROWS)).cast("int"), F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.shiftright(spread, 40).bitwiseAND(63).cast("int"))


def _marked(rows: DataFrame, ids: DataFrame) -> tuple[DataFrame, Column]:
    place, mark = _place(F.col("doc_id"))
    marks = ids.groupBy(place.alias("__row")).agg(F.bit_or(mark).alias("__marks"))
    row, mark = _place(rows["doc_id"])
    joined = rows.join(F.broadcast(marks), row == marks["__row"], "left")
    return joined, F.coalesce(marks["__marks"].bitwiseAND(mark) != 0, F.lit(False))


def among(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose doc_id is in ``ids`` (doc_id), in the same columns.

    A small membership table of hashed marks, broadcast at its fixed size, first
    drops most other rows, so that whole texts move only where they are needed;
    an exact join follows.
    """
    joined, perhaps = _marked(rows, ids)
    return joined.where(perhaps).select(*[rows[c] for c in rows.columns]).join(ids, "doc_id", "left_semi").select(
        *rows.columns)


def not_among(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose doc_id is null or not in ``ids`` (doc_id), in the same columns; most of them do not move."""
    joined, perhaps = _marked(rows, ids)
    own = [rows[c] for c in rows.columns]
    return joined.where(~perhaps).select(*own).unionByName(
        joined.where(perhaps).select(*own).join(ids, "doc_id", "left_anti").select(*rows.columns))
