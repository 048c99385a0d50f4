"""Delimited text files with quoted line breaks, read by many tasks each.

A line break inside quotes does not end a record, so whether a line begins one
depends on all quotes before it.  Only their parity matters (a quote within a
field is written twice), and parities combine: each block of a file is first
scanned on its own, then a running sum over the blocks tells in which state each
one begins.  With that, tasks put the records of their own lines together.  Only
records that cross from one batch of lines to the next move, to be joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from premia.operators.smalltables import small_or_none
from premia.workers import send_by_value

BLOCK = ["source_file", "block"]
#: Layouts of one set of files; each adds an expression to the plan.
MAX_LAYOUTS = 100


def text_lines(spark: SparkSession, path: str) -> DataFrame:
    """(source_file, block, value): every line in the order of its block, without the line feed."""
    return spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("source_file"), F.col("_metadata.file_block_start").alias("block"), "value")


def by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, bool]]:
    """Parts of the batches that lie in one block each, and whether the block begins there."""
    last = None
    for batch in batches:
        files, blocks = batch.column(0).dictionary_encode().indices.to_numpy(), batch.column(1).to_numpy()
        cuts = np.flatnonzero((np.diff(files) != 0) | (np.diff(blocks) != 0)) + 1
        for start, end in zip(np.r_[0, cuts], np.r_[cuts, len(batch)]):
            if start < end:
                part = batch.slice(start, end - start)
                block = part.column(0)[0].as_py(), part.column(1)[0].as_py()
                yield part, block != last
                last = block


def quotes_in(lines: pa.Array) -> np.ndarray:
    return pc.count_substring(lines, '"').to_numpy(zero_copy_only=False).astype(np.int64)


def block_starts(lines: DataFrame) -> DataFrame:
    """(source_file, block, inside, lines_before, header): the state at the start of each block.

    ``inside`` is 1 if the block begins within quotes; ``header`` is the first line of its file.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, begins in by_block(batches):
            file, block = part.column(0)[0].as_py(), part.column(1)[0].as_py()
            header = part.column(2)[0].as_py() if begins and block == 0 else None
            yield pa.RecordBatch.from_pydict({"source_file": [file], "block": [block], "quotes": [int(quotes_in(part.column(2)).sum())],
                                              "lines": [len(part)], "header": pa.array([header], pa.string())})

    found = lines.mapInArrow(scan, "source_file string, block long, quotes long, lines long, header string").groupBy(*BLOCK).agg(
        F.sum("quotes").alias("quotes"), F.sum("lines").alias("lines"), F.max("header").alias("header"))
    file = Window.partitionBy("source_file")
    before = file.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    return found.select(*BLOCK, (F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2).alias("inside"),
                        F.coalesce(F.sum("lines").over(before), F.lit(0)).alias("lines_before"),
                        F.max("header").over(file).alias("header"))


def with_block_starts(lines: DataFrame, starts: DataFrame) -> DataFrame:
    """The lines beside their block's start, in the order of their block.

    Up to 100,000 blocks (over 10 TB at the usual size) are looked up in every
    task, so that lines stay where they are read; more are joined and sorted again.
    """
    small = small_or_none(starts)
    if small is not None:
        return lines.join(small, BLOCK, "left")
    placed = lines.withColumn("at", F.monotonically_increasing_id()).join(starts, BLOCK, "left")
    return placed.repartition(*BLOCK).sortWithinPartitions(*BLOCK, "at").drop("at")


def records(lines: DataFrame, starts: DataFrame) -> DataFrame:
    """(source_file, line_no, layout, record) from lines and their blocks' (inside, lines_before, layout).

    line_no is where the record begins in its file, counted from 1.
    """

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, begins in by_block(batches):
            if begins:
                inside, line_no = part.column(3)[0].as_py(), part.column(4)[0].as_py()
                if inside is None:
                    raise ValueError("the files were split differently for the second reading; read them again")
            after = (inside + np.cumsum(quotes_in(part.column(2)))) % 2
            starts_record = np.r_[inside, after[:-1]] == 0
            first = np.flatnonzero(starts_record | (np.arange(len(part)) == 0))
            last = np.r_[first[1:], len(part)] - 1
            text = part.column(2).take(pa.array(first)).to_pylist()
            for i in np.flatnonzero(last > first):
                text[i] = "\n".join(part.column(2).slice(first[i], last[i] - first[i] + 1).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(first)), pa.array(line_no + 1 + first), part.column(5).take(pa.array(first)),
                 pa.array(starts_record[first]), pa.array(after[last] == 0), pa.array(text, pa.string())],
                names=["source_file", "line_no", "layout", "begins", "ends", "record"])
            inside, line_no = int(after[-1]), line_no + len(part)

    joined = with_block_starts(lines, starts).select(*BLOCK, "value", "inside", "lines_before", "layout")
    found = joined.mapInArrow(
        assemble, "source_file string, line_no long, layout int, begins boolean, ends boolean, record string")
    whole = F.col("begins") & F.col("ends")
    number = F.sum(F.col("begins").cast("int")).over(Window.partitionBy("source_file").orderBy("line_no"))
    pieces = F.sort_array(F.collect_list(F.struct("line_no", "record")))
    crossing = found.where(~whole).withColumn("number", number).groupBy("source_file", "number").agg(
        F.min("line_no").alias("line_no"), F.first("layout").alias("layout"),
        F.array_join(F.transform(pieces, lambda piece: piece["record"]), "\n").alias("record"))
    columns = ["source_file", "line_no", "layout", "record"]
    return found.where(whole).select(*columns).unionByName(crossing.select(*columns))


def field(name: str, layouts: list[list[str]]) -> Column:
    """The column ``name`` of a parsed record, where its layout (counted from 1) has it."""
    places = [(number, names.index(name)) for number, names in enumerate(layouts, 1) if name in names]
    value = F.lit(None).cast("string")
    for place in dict.fromkeys(place for _, place in places):
        held = F.col("layout").isin([number for number, at in places if at == place])
        value = F.when(held, F.col(f"parsed.c{place}")).otherwise(value)
    return value


def read_delimited(spark: SparkSession, path: str, columns: list[str], sep: str = ";") -> DataFrame:
    """``columns`` as text, with source_file and line_no, from files with a header line each.

    Columns are found by name, in any order, also if it differs between files;
    those that a file lacks are null.  Fields come back unchanged; quotes in
    them have to be doubled.  Blank lines outside quotes are no records.
    """
    send_by_value()
    lines = text_lines(spark, path)
    starts = block_starts(lines)
    headers = [row.header for row in starts.select("header").distinct().limit(MAX_LAYOUTS + 1).collect()]
    if len(headers) > MAX_LAYOUTS:
        raise ValueError(f"more than {MAX_LAYOUTS} different header lines in {path}")
    layout = F.array_position(F.array(*map(F.lit, headers)), F.col("header")).cast("int") if headers else F.lit(0)
    found = records(lines, starts.withColumn("layout", layout).drop("header")).where(
        (F.col("line_no") > 1) & ~F.col("record").isin("", "\r"))
    options = {"sep": sep, "quote": '"', "escape": '"', "multiLine": "true", "lineSep": "\n", "maxCharsPerColumn": "-1",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    layouts = [[name.strip('"') for name in header.removeprefix("\ufeff").rstrip("\r").split(sep)] for header in headers]
    width = max(map(len, layouts), default=1)
    text = F.regexp_replace("record", "\r$", "")
    # A step of its own: a field taken directly from from_csv would have the record parsed for it alone.
    parsed = found.select(F.from_csv(text, ", ".join(f"c{i} string" for i in range(width)), options).alias("parsed"),
                          "layout", "source_file", "line_no")
    return parsed.select(*[field(c, layouts).alias(c) for c in columns], "source_file", "line_no")
