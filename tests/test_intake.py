"""Intake of delivered CSV files against Python's csv module, and after a stop at every step."""

from __future__ import annotations

import csv
import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from estatelens import catalog
from estatelens.plans import intake_job, merge_job
from estatelens.schema import SALE_FIELDS

FILES = "src_file string, received_at timestamp_ntz, content string"
HEADER = ",".join(SALE_FIELDS)


def number(text: str | None, whole: bool = False):
    pattern = r"[+-]?[0-9]+" if whole else r"[+-]?[0-9]+(\.[0-9]+)?"
    return (int if whole else float)(text) if text is not None and re.fullmatch(pattern, text) else None


def taken_in_one_by_one(files) -> tuple[list, set, set]:
    """Current sales, refused files and quarantined lines (file and line number), line by line."""
    sales, refused, aside = {}, set(), set()
    for src_file, received_at, content in files:
        lines = [line for line in re.split("\r?\n", content) if line]
        if not lines or next(csv.reader(lines[:1])) != list(SALE_FIELDS):
            refused.add(src_file)
            continue
        for at, line in enumerate(lines[1:], 2):
            fields = next(csv.reader([line]))
            if len(fields) != len(SALE_FIELDS):
                aside.add((src_file, at))
                continue
            row = dict(zip(SALE_FIELDS, fields))
            text = re.sub('[", ]', "", row["price"])
            price = number(text)
            if text and price is None:
                aside.add((src_file, at))
            id_, date = number(row["id"], True), row["date"]
            if id_ is None or not re.fullmatch("[0-9]{8}T[0-9]{6}", date):
                continue
            key = (id_, dt.datetime.strptime(date[:8], "%Y%m%d").date())
            new = (received_at, price is not None, price or 0.0)
            sales[key] = max(sales.get(key, new), new)
    return sorted((*key, p if known else None, at) for key, (at, known, p) in sales.items()), refused, aside


def taken_in(spark, table) -> tuple[list, set, set]:
    return (sorted(map(tuple, merge_job.current_sales(spark, table).collect())),
            {r.src_file for r in intake_job.refused_files(spark, table).collect()},
            {(r.src_file, r.line_number) for r in intake_job.quarantined_lines(spark, table).collect()})


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sample_files_match_the_csv_module(spark, data_root, tmp_path, folder):
    data_dir, table = os.path.join(data_root, folder), str(tmp_path / "current")
    result = catalog.merge_sale_files(spark, data_dir, table)
    assert result.columns == ["id", "date", "price", "received_at"]
    files = [tuple(r) for r in spark.read.parquet(f"{data_dir}/sale_files.parquet")
             .select("src_file", "received_at", "content").collect()]
    expected = taken_in_one_by_one(files)
    assert taken_in(spark, table) == expected
    assert expected[1] and expected[0]


def made_up_files() -> list[tuple]:
    # Made-up deliveries: a right one, a corrected one, a damaged one, and files of other layouts.
    def sale(id_, price, day="20230105"):
        return f"{id_},{day}T000000,{price},3,2,1000,5000,1,No,No View,Good,7,1990,01478,47.5,-122.2"

    at = [dt.datetime(2023, 2, day) for day in range(1, 9)]
    without_price = ",".join(f for f in SALE_FIELDS if f != "price")
    swapped = HEADER.replace("lat,long", "long,lat")
    return [("a", at[0], f"{HEADER}\r\n{sale(1, '\"1,250,000\"')}\r\n\r\n{sale(2, 'TBD')}\r\n"),
            ("b", at[1], f"{HEADER}\n{sale(1, '\"\"\"1,300,000\"\"\"')}\n{sale(3, '1,250,000')}\n{sale(4, 5)[:30]}\n{sale(5, '')}"),
            ("c", at[2], f"{without_price}\n{sale(6, 7)}\n"), ("d", at[3], f"{swapped}\n{sale(7, 8)}"),
            ("e", at[4], f"{HEADER},agent\n{sale(8, 9)},x"), ("f", at[5], ""), ("g", at[6], HEADER),
            ("h", at[7], f"{HEADER}\n{sale(9, 1, '20230301')}\n{sale(9, 2, '20230301')}\n{sale('', 2)}")]


def test_refused_files_tell_the_reason(spark, tmp_path):
    table, files = str(tmp_path / "current"), made_up_files()
    assert intake_job.take_in_files(spark, spark.createDataFrame(files, FILES), table) == len(files)
    assert intake_job.take_in_files(spark, spark.createDataFrame(files, FILES), table) == 0
    assert taken_in(spark, table) == taken_in_one_by_one(files)
    assert {r.src_file: r.reason for r in intake_job.refused_files(spark, table).collect()} == {
        "c": "fields missing from the header: price", "d": "fields of the header in another order",
        "e": "unknown fields in the header: agent", "f": "no header line"}


@pytest.mark.parametrize("step", range(1, 5))
def test_no_sale_is_lost_or_set_aside_twice_after_a_stop(spark, tmp_path, monkeypatch, step):
    table, files = str(tmp_path / "current"), made_up_files()
    df, steps = spark.createDataFrame(files, FILES), []
    intake_job.take_in_files(spark, df.where("src_file < 'b'"), table)

    def stopping(name):
        original = getattr(merge_job.fs, name)

        def act(*arguments):
            steps.append(name)
            if len(steps) == step:
                raise KeyboardInterrupt
            return original(*arguments)
        return act

    with monkeypatch.context() as patched:
        for name in ("touch", "exists", "delete"):
            patched.setattr(merge_job.fs, name, stopping(name))
        try:
            intake_job.take_in_files(spark, df, table)
        except KeyboardInterrupt:
            pass
    assert len(steps) >= step
    intake_job.take_in_files(spark, df, table)
    assert taken_in(spark, table) == taken_in_one_by_one(files)


def test_ledgers_of_many_merges(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(merge_job, "WHOLE_LEDGER_EVERY", 3)
    table, files = str(tmp_path / "current"), made_up_files()
    df = spark.createDataFrame(files, FILES)
    for name, *_ in files:
        assert intake_job.take_in_files(spark, df.where(F.col("src_file") == name), table) == 1
    assert merge_job.merged_files(spark, table).count() == len(files)
    assert intake_job.take_in_files(spark, df, table) == 0
