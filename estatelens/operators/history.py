"""Sale history: copies, corrections, latest sales and monthly trends.

Picking "the line received last, then the highest price" is a ``max`` over a
struct ``(received_at, price)``: Spark orders structs field by field with null
lowest, and ``max`` is an ordinary aggregate with map-side partial
aggregation.  No sort of a whole group and no window over an unbounded
partition is needed, so a house or a line repeated a million times costs the
same as any other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.functions import month_start
from estatelens.operators.cleaning import SALE_LINES_SQL
from estatelens.operators.reports import price_stats_by_zipcode
from estatelens.schema import SALE_FIELDS


# Fields that spread lines over tasks; equal lines agree in them.
_SPREAD = ("id", "date", "bedrooms", "waterfront", "view", "condition", "grade", "yr_built", "zipcode")


def _copies_together(lines: DataFrame) -> DataFrame:
    """The lines with all copies of one in the same task.

    Grouped as they are read, nearly all lines of a large file part would be groups that
    one task holds at once.  Spark sizes the parts dealt here by what they hold.
    """
    return lines.repartition(*_SPREAD)


def dedupe_sale_lines(lines: DataFrame) -> DataFrame:
    """One row per distinct typed line (all 16 fields, null equal to null).

    copies: how many delivered lines collapsed into it; first_received_at: the
    earliest arrival among them.  Delivery columns are not compared, so lines
    repeated in a file and whole re-sent files collapse.
    """
    return _copies_together(lines).groupBy(*SALE_FIELDS).agg(
        F.count(F.lit(1)).alias("copies"), F.min("received_at").alias("first_received_at"))


def price_stats_by_zipcode_distinct(lines: DataFrame) -> DataFrame:
    """Zipcode price statistics over distinct lines; copies count once."""
    distinct = _copies_together(lines.select(*SALE_FIELDS)).distinct()
    return price_stats_by_zipcode(distinct)


def price_stats_by_zipcode_for_period(lines: DataFrame, start: str | dt.date = "2023-01-01",
                                      end: str | dt.date = "2024-01-01") -> DataFrame:
    """Zipcode price statistics over lines dated on or after ``start`` and before ``end``."""
    start_d = F.lit(start).cast("date")
    end_d = F.lit(end).cast("date")
    return price_stats_by_zipcode(lines.where((F.col("date") >= start_d) & (F.col("date") < end_d)))


def _sales(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("id").isNotNull() & F.col("date").isNotNull())


def corrected_sales(lines: DataFrame) -> DataFrame:
    """One row per sale ``(id, date)`` with the price of its last delivery.

    Among the lines with the latest ``received_at`` the highest price wins,
    null lowest; ``lines`` counts every line of the sale.
    """
    latest = F.max(F.struct("received_at", "price")).alias("_latest")
    return (_sales(lines).groupBy("id", "date").agg(latest, F.count(F.lit(1)).alias("lines"))
            .select("id", "date", "_latest.price", "_latest.received_at", "lines"))


def latest_sale_per_house(lines: DataFrame) -> DataFrame:
    """Per house: its latest sale (date, then arrival, then price) and its number of sale dates."""
    per_sale = (_sales(lines).groupBy("id", "date")
                .agg(F.max(F.struct("received_at", "price")).alias("_latest")))
    latest = F.max(F.struct("date", "_latest.received_at", "_latest.price")).alias("_pick")
    return (per_sale.groupBy("id").agg(latest, F.count(F.lit(1)).alias("sales"))
            .select("id", "_pick.date", "_pick.price", "_pick.received_at", "sales"))


def monthly_sales_by_zipcode(lines: DataFrame) -> DataFrame:
    """Per zipcode and sale month: lines, priced lines and mean price."""
    return (lines.where(F.col("date").isNotNull())
            .groupBy("zipcode", month_start("date").alias("month"))
            .agg(F.count(F.lit(1)).alias("sales"), F.count("price").alias("priced"),
                 F.avg("price").alias("avg_price")))


_ALL16 = ", ".join(SALE_FIELDS)

# History queries in DuckDB SQL over a view named house_sales_raw.
DEDUPE_SALE_LINES_SQL = f"""
WITH lines AS ({SALE_LINES_SQL})
SELECT {_ALL16}, CAST(count(*) AS BIGINT) AS copies, min(received_at) AS first_received_at
FROM lines GROUP BY ALL
"""

PRICE_STATS_BY_ZIPCODE_DISTINCT_SQL = f"""
WITH lines AS (SELECT DISTINCT {_ALL16} FROM ({SALE_LINES_SQL}))
SELECT zipcode, avg(price) AS avg_price, max(price) AS max_price, min(price) AS min_price,
       CAST(count(price) AS BIGINT) AS house_count
FROM lines GROUP BY zipcode
"""

PRICE_STATS_BY_ZIPCODE_FOR_PERIOD_SQL = f"""
WITH lines AS ({SALE_LINES_SQL})
SELECT zipcode, avg(price) AS avg_price, max(price) AS max_price, min(price) AS min_price,
       CAST(count(price) AS BIGINT) AS house_count
FROM lines WHERE date >= DATE '2023-01-01' AND date < DATE '2024-01-01'
GROUP BY zipcode
"""

CORRECTED_SALES_SQL = f"""
WITH lines AS ({SALE_LINES_SQL}),
ranked AS (
  SELECT id, date, price, received_at,
    row_number() OVER (PARTITION BY id, date ORDER BY received_at DESC, price DESC NULLS LAST) AS rn,
    count(*) OVER (PARTITION BY id, date) AS lines
  FROM lines WHERE id IS NOT NULL AND date IS NOT NULL)
SELECT id, date, price, received_at, CAST(lines AS BIGINT) AS lines FROM ranked WHERE rn = 1
"""

LATEST_SALE_PER_HOUSE_SQL = f"""
WITH lines AS ({SALE_LINES_SQL}),
ranked AS (
  SELECT id, date, price, received_at,
    row_number() OVER (PARTITION BY id ORDER BY date DESC, received_at DESC, price DESC NULLS LAST) AS rn,
    count(DISTINCT date) OVER (PARTITION BY id) AS sales
  FROM lines WHERE id IS NOT NULL AND date IS NOT NULL)
SELECT id, date, price, received_at, CAST(sales AS BIGINT) AS sales FROM ranked WHERE rn = 1
"""

MONTHLY_SALES_BY_ZIPCODE_SQL = f"""
WITH lines AS ({SALE_LINES_SQL})
SELECT zipcode, CAST(date_trunc('month', date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS sales,
       CAST(count(price) AS BIGINT) AS priced, avg(price) AS avg_price
FROM lines WHERE date IS NOT NULL GROUP BY ALL
"""
