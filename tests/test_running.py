"""Row numbers and running totals of groups that are divided over several tasks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import functions as F

from estatelens.operators.running import in_ranges, number_rows, running


def test_rows_are_numbered_in_order_across_ranges(spark):
    rows = [("hot", n * 7919 % 5000) for n in range(5000)] + [("small", n) for n in range(9)] + [(None, 5), (None, None)]
    found = number_rows(spark.createDataFrame(rows, "g string, v int"), ["g"], ["v"]).collect()
    assert {(r.g, r.v, r.position) for r in found} == (
        {("hot", n, n) for n in range(5000)} | {("small", n, n) for n in range(9)} | {(None, None, 0), (None, 5, 1)})


def test_equal_rows_are_divided_and_get_different_numbers(spark):
    df = spark.range(4000).select(F.lit(1).alias("g"), F.lit("same").alias("v"))
    assert in_ranges(df, ["g"], ["v"]).select("_range").distinct().count() > 4
    assert sorted(r.position for r in number_rows(df, ["g"], ["v"]).collect()) == list(range(4000))


def test_running_sums_and_exclusive_ors(spark):
    df = spark.range(3000).select((F.col("id") % 3).alias("g"), "id")
    found = running(in_ranges(df, ["g"], ["id"]), ["g"], ["id"], total=F.col("id"), bits_xor=F.col("id")).collect()
    for row in found:
        until = range(row.g, row.id + 1, 3)
        assert (row.total, row.bits_xor) == (sum(until), reduce(int.__xor__, until, 0))


def test_empty_table(spark):
    assert not number_rows(spark.createDataFrame([], "g int, v int"), ["g"], ["v"]).count()
