"""Top-k reports.

``orderBy(...).limit(k)`` plans as a take-ordered: every task keeps its own k
best rows and only those are merged, so the cost is one pass over the data and
k rows per task, with no global sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, ordering: Sequence[Column], k: int, columns: Sequence[str]) -> DataFrame:
    """The first ``k`` rows of ``df`` in ``ordering``, numbered by ``rank`` from 1."""
    top = df.orderBy(*ordering).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*ordering)).alias("rank"), *columns)


def top_zipcodes_by_avg_price(stats: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` zipcodes with the highest mean price; ties by zipcode ascending."""
    eligible = stats.where(F.col("zipcode").isNotNull() & F.col("avg_price").isNotNull())
    return top_k(eligible, [F.col("avg_price").desc(), F.col("zipcode").asc()], k,
                 ["zipcode", "avg_price", "house_count"])


def top_priced_sales(lines: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` highest-priced lines; ties by id, date, received_at, zipcode (nulls last)."""
    ordering = [F.col("price").desc()] + [F.col(c).asc_nulls_last() for c in ("id", "date", "received_at", "zipcode")]
    return top_k(lines.where(F.col("price").isNotNull()), ordering, k,
                 ["id", "date", "price", "zipcode", "received_at"])


def _sql():
    from estatelens.operators.reports import PRICE_STATS_BY_ZIPCODE_SQL
    from estatelens.operators.cleaning import SALE_LINES_SQL
    return PRICE_STATS_BY_ZIPCODE_SQL, SALE_LINES_SQL


_STATS_SQL, _LINES_SQL = _sql()

# Top-k reports in DuckDB SQL over a view named house_sales_raw.
TOP_ZIPCODES_BY_AVG_PRICE_SQL = f"""
WITH stats AS ({_STATS_SQL})
SELECT CAST(row_number() OVER (ORDER BY avg_price DESC, zipcode ASC) AS INTEGER) AS rank,
       zipcode, avg_price, house_count
FROM stats WHERE zipcode IS NOT NULL AND avg_price IS NOT NULL
ORDER BY avg_price DESC, zipcode ASC LIMIT 10
"""

TOP_PRICED_SALES_SQL = f"""
WITH lines AS ({_LINES_SQL})
SELECT CAST(row_number() OVER (ORDER BY price DESC, id ASC NULLS LAST, date ASC NULLS LAST,
                                        received_at ASC NULLS LAST, zipcode ASC NULLS LAST) AS INTEGER) AS rank,
       id, date, price, zipcode, received_at
FROM lines WHERE price IS NOT NULL
ORDER BY price DESC, id ASC NULLS LAST, date ASC NULLS LAST, received_at ASC NULLS LAST, zipcode ASC NULLS LAST
LIMIT 100
"""
