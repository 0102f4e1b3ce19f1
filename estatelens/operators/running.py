"""Running totals and row numbers of groups that may be too large for one task.

A window over a group sorts all of it in one task.  Here the rows are first divided
into ranges of their order, whatever group they belong to, and written.  Each range is
then numbered or summed on its own, and the total of what a group has in earlier ranges is
added.  Only a group that continues from one range into the next needs such a total, so
there are fewer of these than ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelens.session import work_folder

RANGE = "_range"
TIE = "_tie"


def in_ranges(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """The rows in a table of their own, with the number of their range (``_range``).

    Equal rows are told apart by ``_tie``, so that any number of them can be divided.
    """
    spark = df.sparkSession
    path = work_folder(spark, "ranges")
    told_apart = df.withColumn(TIE, F.xxhash64(F.monotonically_increasing_id()))
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    told_apart.repartitionByRange(partitions, *keys, *order, TIE).withColumn(RANGE, F.spark_partition_id()) \
        .write.parquet(path)
    return spark.read.parquet(path)


def running(ranges: DataFrame, keys: Sequence[str], order: Sequence[str | Column], **values: Column) -> DataFrame:
    """Add the running total of each value over its group, the row itself included.

    ``ranges`` comes from :func:`in_ranges` with the same keys and order.  A whole number
    is summed; the bits of a value named ``..._xor`` are combined by exclusive or.
    """
    keys = list(keys)

    def total(name: str, value: Column) -> Column:
        return F.bit_xor(value) if name.endswith("_xor") else F.sum(value)

    def both(name: str, one: Column, other: Column) -> Column:
        return one.bitwiseXOR(other) if name.endswith("_xor") else one + other

    earlier = Window.partitionBy(*keys).orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    before = (ranges.groupBy(RANGE, *keys).agg(*[total(n, v).alias(n) for n, v in values.items()])
              .select(F.col(RANGE).alias("_r"), *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
                      *[total(n, F.col(n)).over(earlier).alias(f"_before_{n}") for n in values],
                      F.count(F.lit(1)).over(earlier).alias("_earlier"))
              .where("_earlier > 0").drop("_earlier"))
    so_far = Window.partitionBy(RANGE, *keys).orderBy(*order, TIE).rowsBetween(Window.unboundedPreceding, 0)
    local = ranges.select("*", *[total(n, v).over(so_far).alias(n) for n, v in values.items()])
    same = (F.col(RANGE) == F.col("_r"))
    for i, key in enumerate(keys):
        same &= F.col(key).eqNullSafe(F.col(f"_k{i}"))
    # At most one group continues into each range, so this table is smaller than the number of ranges.
    joined = local.join(F.broadcast(before), same, "left")
    return joined.select(*ranges.columns, *[
        both(n, F.col(n), F.coalesce(f"_before_{n}", F.lit(0))).alias(n) for n in values])


def number_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], name: str = "position") -> DataFrame:
    """The rows with their place in their group, from 0 on; equal rows follow each other in any order."""
    numbered = running(in_ranges(df, keys, order), keys, order, **{name: F.lit(1)})
    return numbered.select(*df.columns, (F.col(name) - 1).alias(name))
