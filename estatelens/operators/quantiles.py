"""Exact and approximate quantiles and distinct counts per group.

Exact quantiles reduce each group to the counts of its different values.  These are summed
in order of the values, over ranges that are divided among tasks, and the values at the
wanted ranks are picked.  No task holds a whole group, and groups of any size take the same way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.operators.running import in_ranges, running


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, qs: Sequence[float],
                    names: Sequence[str] | None = None, count_name: str = "n") -> DataFrame:
    """Exact quantiles of ``value`` per group, interpolated between neighbouring ranks.

    For quantile ``q`` over ``n`` non-null values sorted ascending, the result is
    ``v[floor(p)] + (p - floor(p)) * (v[ceil(p)] - v[floor(p)])`` with
    ``p = q * (n - 1)``; for ``q = 0.5`` that is the middle value or the mean of
    the two middle values.  NaN counts as missing.  Groups with no value get
    null quantiles.  Returns the keys, ``count_name`` and one column per quantile.
    """
    names = list(names or [f"q{i}" for i in range(len(qs))])
    groups = [f"_g{i}" for i in range(len(keys))] or ["_g0"]
    v = F.col(value).cast("double")
    counts = (df.select(*([F.col(k).alias(g) for k, g in zip(keys, groups)] or [F.lit(0).alias("_g0")]),
                        F.when(~F.isnan(v), v).alias("value"))
              .groupBy(*groups, "value").agg(F.count(F.lit(1)).alias("c")))
    ranges = in_ranges(counts, groups, ["value"])
    present = F.when(F.col("value").isNotNull(), F.col("c")).otherwise(0)
    totals = ranges.groupBy(*[F.col(g).alias(f"{g}_") for g in groups]).agg(F.sum(present).alias("n"))
    same = F.lit(True)
    for g in groups:
        same &= F.col(g).eqNullSafe(F.col(f"{g}_"))
    so_far = running(ranges, groups, ["value"], end=present).join(totals, same)

    def at(rank):
        return F.max(F.when((F.col("end") - present <= rank) & (rank < F.col("end")), F.col("value")))

    picked = []
    for i, q in enumerate(qs):
        position = F.lit(float(q)) * (F.col("n") - 1)
        picked += [at(F.floor(position)).alias(f"_lo{i}"), at(F.ceil(position)).alias(f"_hi{i}")]
    found = so_far.groupBy(*groups).agg(F.max("n").alias("n"), *picked)
    out = []
    for i, (q, name) in enumerate(zip(qs, names)):
        position = F.lit(float(q)) * (F.col("n") - 1)
        lo, hi = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        out.append((lo + (position - F.floor(position)) * (hi - lo)).alias(name))
    return found.select(*[F.col(g).alias(k) for k, g in zip(keys, groups)], F.col("n").alias(count_name), *out)


def median_by_group(df: DataFrame, keys: Sequence[str], value: str, name: str = "median",
                    count_name: str = "n") -> DataFrame:
    """Exact median of ``value`` per group, with the count of non-null values."""
    return exact_quantiles(df, keys, value, [0.5], [name], count_name)


def approx_quantiles_by_group(df: DataFrame, keys: Sequence[str], value: str, qs: Sequence[float],
                              names: Sequence[str], accuracy: int = 10_000,
                              count_name: str = "n") -> DataFrame:
    """Approximate quantiles per group with rank error at most ``1/accuracy`` of the group size.

    Each returned value is one of the group's values.  The sketch is merged
    map-side, so memory per group is bounded whatever the group's size.  NaN
    counts as missing.
    """
    v = F.col(value).cast("double")
    clean = F.when(~F.isnan(v), v)
    agg = df.groupBy(*keys).agg(F.count(clean).alias(count_name),
                                F.percentile_approx(clean, list(qs), accuracy).alias("_q"))
    return agg.select(*keys, count_name, *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])


def approx_distinct_by_group(df: DataFrame, keys: Sequence[str], value: str, rsd: float = 0.01,
                             count_name: str = "lines", distinct_name: str = "distinct") -> DataFrame:
    """Row count and HyperLogLog++ estimate of distinct non-null ``value`` per group.

    ``rsd`` is the relative standard deviation; 0.01 keeps the estimate within
    5% of the exact count with overwhelming probability.
    """
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name),
                                 F.approx_count_distinct(value, rsd).alias(distinct_name))


def _lines_sql() -> str:
    from estatelens.operators.cleaning import SALE_LINES_SQL
    return SALE_LINES_SQL


# Exact median price per zipcode in DuckDB SQL over a view named house_sales_raw.
MEDIAN_PRICE_BY_ZIPCODE_SQL = f"""
WITH lines AS ({_lines_sql()})
SELECT zipcode, CAST(count(price) AS BIGINT) AS priced, median(price) AS median_price
FROM lines GROUP BY zipcode
"""
