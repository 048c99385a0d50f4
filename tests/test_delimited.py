"""Delimited files read in blocks, against Python's own reader."""

import csv
import random

import pytest

from premia.sources import delimited
from premia.sources.delimited import read_delimited

COLUMNS = ["plain", "odd", "number"]


def made_up_records(n: int, seed: int) -> list[list[str]]:
    rng = random.Random(seed)
    odd = ["", " blank ", 'say "x"', "a;b", "two\nlines", "\n", "\r\nafter", '"', '";"\n";"', "é\n\n\nü", "NA", "\n" * 300, "x;\n" * 200]
    return [[f"r{i}", rng.choice(odd), str(rng.randrange(1000))] for i in range(n)]


def write(path, records: list[list[str]], order: list[int], line_end: str) -> None:
    with open(path, "w", encoding="utf-8", newline="") as file:
        writer = csv.writer(file, delimiter=";", lineterminator=line_end)
        writer.writerows([row[i] for i in order] for row in [COLUMNS, *records])


@pytest.fixture
def settings(spark):
    held = {key: spark.conf.get(key) for key in ("spark.sql.files.maxPartitionBytes", "spark.sql.execution.arrow.maxRecordsPerBatch")}
    yield spark.conf
    for key, value in held.items():
        spark.conf.set(key, value)


@pytest.mark.parametrize("block, batch, few_blocks", [
    ("64b", 10_000, True), ("1000b", 7, True), ("1000b", 7, False), ("5000b", 10_000, True), ("128m", 3, True)])
def test_records_are_the_same_at_every_block_size(spark, settings, monkeypatch, tmp_path, block, batch, few_blocks):
    if not few_blocks:
        monkeypatch.setattr(delimited, "small_or_none", lambda starts: None)
    files = {"a.csv": made_up_records(150, 1), "b.csv": made_up_records(90, 2), "c.csv": []}
    for name, records in files.items():
        write(tmp_path / name, records, [2, 0, 1] if name == "b.csv" else [0, 1, 2], "\r\n" if name == "b.csv" else "\n")
    (tmp_path / "empty.csv").write_text("")
    settings.set("spark.sql.files.maxPartitionBytes", block)
    settings.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    frame = read_delimited(spark, f"file://{tmp_path}", [*COLUMNS, "absent"])
    found = sorted(frame.collect(), key=lambda row: (row.source_file, row.line_no))
    for name, records in files.items():
        own = [[row.plain, row.odd or "", row.number] for row in found if row.source_file.endswith(name)]
        assert own == records
    assert len(found) == 240 and all(row.absent is None for row in found)
    assert [row.line_no for row in found if row.plain == "r0"] == [2, 2]


def test_one_file_is_read_by_many_tasks(spark, settings, tmp_path):
    write(tmp_path / "a.csv", made_up_records(400, 3), [0, 1, 2], "\n")
    settings.set("spark.sql.files.maxPartitionBytes", "2000b")
    assert spark.read.text(f"file://{tmp_path}").rdd.getNumPartitions() > 5
    assert read_delimited(spark, f"file://{tmp_path}", COLUMNS).count() == 400


def test_a_record_is_parsed_once_for_all_its_fields(spark, tmp_path):
    write(tmp_path / "a.csv", made_up_records(20, 4), [0, 1, 2], "\n")
    write(tmp_path / "b.csv", made_up_records(20, 5), [2, 0, 1], "\n")
    parses = [read_delimited(spark, f"file://{tmp_path}", columns)._jdf.queryExecution().optimizedPlan().toString().count("from_csv")
              for columns in (COLUMNS[:1], COLUMNS)]
    assert parses[0] == parses[1] > 0
