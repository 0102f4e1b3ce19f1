"""Exact and approximate quantiles against brute force."""

import math
import random

import numpy as np

from estatelens.operators.quantiles import (
    approx_distinct_by_group,
    approx_quantiles_by_group,
    exact_quantiles,
    median_by_group,
)


def sample_rows(seed=7):
    """A hot key with a third of the rows, many small keys, nulls, NaN and ties."""
    rng = random.Random(seed)
    rows = []
    for i in range(6000):
        key = "hot" if i % 3 == 0 else (None if i % 97 == 0 else f"k{i % 40}")
        v = float(rng.randint(0, 400)) if i % 11 else None
        if i % 53 == 0:
            v = float("nan")
        rows.append((key, v))
    rows += [("one", 5.0), ("two", 1.0), ("two", 4.0), ("empty", None)]
    return rows


def brute(rows, q):
    groups = {}
    for k, v in rows:
        groups.setdefault(k, [])
        if v is not None and not math.isnan(v):
            groups[k].append(v)
    out = {}
    for k, vs in groups.items():
        out[k] = (len(vs), float(np.quantile(vs, q)) if vs else None)
    return out


def test_exact_quantiles_match_brute_force(spark):
    rows = sample_rows()
    df = spark.createDataFrame(rows, "k string, v double").repartition(5)
    qs = [0.25, 0.5, 0.9]
    got = {r.k: r for r in exact_quantiles(df, ["k"], "v", qs, ["a", "b", "c"], "n").collect()}
    for q, name in zip(qs, ["a", "b", "c"]):
        for k, (n, expected) in brute(rows, q).items():
            assert got[k].n == n
            if expected is None:
                assert got[k][name] is None
            else:
                assert abs(got[k][name] - expected) < 1e-9, (k, q)


def test_global_median_and_even_count(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,), (float("nan"),)], "v double")
    r = exact_quantiles(df, [], "v", [0.5], ["m"], "n").first()
    assert (r.n, r.m) == (4, 2.5)
    m = median_by_group(spark.createDataFrame([("a", 1.0)], "k string, v double"), ["k"], "v").first()
    assert m["median"] == 1.0


def test_approx_quantiles_rank_error(spark):
    rows = sample_rows(11)
    df = spark.createDataFrame(rows, "k string, v double")
    qs = [0.25, 0.5, 0.75, 0.9]
    got = {r.k: r for r in approx_quantiles_by_group(df, ["k"], "v", qs, ["p25", "p50", "p75", "p90"],
                                                      10_000, "n").collect()}
    groups = {}
    for k, v in rows:
        if v is not None and not math.isnan(v):
            groups.setdefault(k, []).append(v)
    for k, vs in groups.items():
        n = len(vs)
        assert got[k].n == n
        prev = -math.inf
        for q, name in zip(qs, ["p25", "p50", "p75", "p90"]):
            v = got[k][name]
            assert v in vs
            assert sum(x <= v for x in vs) >= (q - 0.01) * n
            assert sum(x >= v for x in vs) >= (1 - q - 0.01) * n
            assert v >= prev
            prev = v


def test_approx_distinct_within_five_percent(spark):
    rows = [("hot", i % 20000) for i in range(60000)] + [("small", i % 7) for i in range(100)] + [("nul", None)]
    df = spark.createDataFrame(rows, "k string, id long")
    got = {r.k: r for r in approx_distinct_by_group(df, ["k"], "id", 0.01, "lines", "houses").collect()}
    assert got["hot"].lines == 60000 and abs(got["hot"].houses - 20000) <= math.ceil(0.05 * 20000)
    assert got["small"].houses == 7 and got["nul"].houses == 0
