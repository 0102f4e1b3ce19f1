"""The price index against NumPy over single pairs, and drift against SQL and small cases."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from estatelens import catalog
from estatelens.operators import drift, history, price_index

from .conftest import assert_matches_sql

SALES = "id long, date date, price double"


def plain_index(sales: list[tuple]) -> dict:
    """One equation per pair, solved by NumPy; months that no chain links with the first have no index."""
    pairs, houses = [], {}
    for id_, date, price in sorted((s for s in sales if s[2] and s[2] > 0), key=lambda s: s[:2]):
        if id_ in houses:
            date0, price0 = houses[id_]
            pairs.append((date0.replace(day=1), date.replace(day=1), math.log(price / price0)))
        houses[id_] = (date, price)
    months = sorted({m for p in pairs for m in p[:2]})
    linked = set(months[:1])
    for _ in months:
        linked |= {m for p in pairs for m in p[:2] if linked & {*p[:2]}}
    place = {m: i for i, m in enumerate(months)}
    matrix, right = np.zeros((len(pairs) + 1, len(months))), np.zeros(len(pairs) + 1)
    for row, (m0, m1, ratio) in enumerate(pairs):
        matrix[row, place[m1]] += 1
        matrix[row, place[m0]] -= 1
        right[row] = ratio
    matrix[-1, 0] = 1
    levels = np.linalg.lstsq(matrix, right, rcond=None)[0]
    return {m: (sum(p[1] == m for p in pairs), 100 * math.exp(levels[place[m]] - levels[0]) if m in linked else None)
            for m in months}


def same_index(found, expected: dict) -> None:
    assert {r.month: r.pairs for r in found} == {m: n for m, (n, _) in expected.items()}
    for row in found:
        index = expected[row.month][1]
        assert row.price_index == (None if index is None else pytest.approx(index, rel=1e-9))


def test_index_of_sample_sales(spark, odd_dir):
    sales = history.corrected_sales(catalog.load_sale_feed(spark, odd_dir)).select("id", "date", "price").collect()
    same_index(catalog.monthly_price_index(spark, odd_dir).collect(), plain_index([tuple(r) for r in sales]))


def test_months_without_a_link_have_no_index(spark):
    day = dt.date
    sales = [(1, day(2021, 3, 5), 100.0), (1, day(2021, 5, 1), 110.0), (1, day(2021, 5, 20), 121.0), (2, day(2021, 4, 1), 5.0),
             (2, day(2021, 8, 1), 10.0), (3, day(2021, 3, 1), 0.0), (3, day(2021, 6, 1), 7.0), (4, day(2021, 7, 1), None)]
    found = price_index.monthly_price_index(spark.createDataFrame(sales, SALES)).collect()
    same_index(found, plain_index(sales))
    assert {r.month.month: r.price_index for r in found}[8] is None
    assert not price_index.monthly_price_index(spark.createDataFrame([], SALES)).count()


def test_drift_of_sample_feeds(spark, odd_dir):
    assert_matches_sql(catalog.model_input_drift(spark, odd_dir), odd_dir, drift.MODEL_INPUT_DRIFT_SQL)


def test_drift_is_symmetric_and_null_without_values(spark):
    schema = "x double, y double, label string"
    a = spark.createDataFrame([(1.0, None, "a"), (2.0, None, "a"), (3.0, None, "b"), (None, None, None)], schema)
    b = spark.createDataFrame([(2.0, 1.0, "A"), (2.5, 1.0, "b")], schema)
    there = drift.field_drift(a, b, ["x", "y", "label"], ["label"]).collect()
    back = drift.field_drift(b, a, ["x", "y", "label"], ["label"]).collect()
    found = {r.field: r.drift for r in there}
    assert found == {"x": pytest.approx(1 / 3), "y": None, "label": pytest.approx(2 / 3)}
    assert found == {r.field: r.drift if r.drift is None else pytest.approx(r.drift) for r in back}
    assert {r.field: (r.missing_trained, r.missing_scored) for r in there} == {"x": (0.25, 0), "y": (1, 0), "label": (0.25, 0)}
    assert {r.drift for r in drift.field_drift(a.limit(0), b, ["x"], []).collect()} == {None}
