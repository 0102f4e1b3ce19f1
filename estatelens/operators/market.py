"""Market measures beyond the four standard reports.

Price per square foot normalises prices by living area, so zipcodes with
larger homes are comparable; repeat-sale appreciation follows the same house
from one sale to the next, which removes the mix of houses from the price
trend.  Both are grouped aggregations; appreciation first pairs each house's
consecutive sales with a window partitioned by house, whose size is bounded by
that house's number of sale dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelens.functions import month_start
from estatelens.operators.cleaning import SALE_LINES_SQL

DAYS_PER_YEAR = 365.25


def price_per_sqft_by_zipcode(lines: DataFrame) -> DataFrame:
    """Per zipcode text: lines, lines with a price and a positive living area, mean price per sq ft."""
    measured = F.col("price").isNotNull() & (F.col("sqft_living") > 0)
    ratio = F.when(measured, F.col("price") / F.col("sqft_living"))
    return lines.groupBy("zipcode").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(measured).alias("measured"),
        F.avg(ratio).alias("avg_price_per_sqft"))


def repeat_sale_appreciation(lines: DataFrame) -> DataFrame:
    """Per zipcode: consecutive sale pairs of the same house and their pooled yearly price change.

    Each sale ``(id, date)`` takes the price and zipcode of its last delivered
    line (highest price among lines received together, null lowest, then the
    highest zipcode text).  Sales with a positive price are ordered by date per
    house and each consecutive pair is counted under the later sale's zipcode.
    ``annual_change = exp(sum(ln(price / previous price)) / sum(years held)) - 1``:
    a rate pooled over all pairs and weighted by holding time, so a quick resale
    does not dominate the way an annualised per-pair rate would.
    """
    sales = (lines.where(F.col("id").isNotNull() & F.col("date").isNotNull())
             .groupBy("id", "date")
             .agg(F.max(F.struct("received_at", "price", "zipcode")).alias("_w"))
             .select("id", "date", "_w.price", "_w.zipcode")
             .where(F.col("price") > 0))
    w = Window.partitionBy("id").orderBy("date")
    pairs = (sales.select("zipcode", "date", "price",
                          F.lag("date").over(w).alias("prev_date"), F.lag("price").over(w).alias("prev_price"))
             .where(F.col("prev_date").isNotNull()))
    years = F.datediff("date", "prev_date") / F.lit(DAYS_PER_YEAR)
    growth = F.log(F.col("price") / F.col("prev_price"))
    agg = pairs.groupBy("zipcode").agg(F.count(F.lit(1)).alias("pairs"), F.sum(years).alias("years_held"),
                                       F.sum(growth).alias("_growth"))
    return agg.select("zipcode", "pairs", "years_held",
                      (F.exp(F.col("_growth") / F.col("years_held")) - 1).alias("annual_change"))


def zipcode_sale_velocity(lines: DataFrame) -> DataFrame:
    """Per zipcode text and sale month: distinct houses sold, and the median days since their previous sale.

    A sale counts once however often it was delivered, in every zipcode that its lines
    name; the previous sale may lie in another.
    """
    sales = (lines.where(F.col("id").isNotNull() & F.col("date").isNotNull()).select("id", "date", "zipcode").distinct()
             .withColumn("day", F.unix_date("date")))
    earlier = Window.partitionBy("id").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    return (sales.withColumn("wait", F.col("day") - F.max("day").over(earlier))
            .groupBy("zipcode", month_start("date").alias("month"))
            .agg(F.countDistinct("id").alias("houses"), F.median("wait").alias("median_days")))


# The two market measures in DuckDB SQL over a view named house_sales_raw.
PRICE_PER_SQFT_BY_ZIPCODE_SQL = f"""
WITH lines AS ({SALE_LINES_SQL})
SELECT zipcode, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE price IS NOT NULL AND sqft_living > 0) AS BIGINT) AS measured,
       avg(CASE WHEN price IS NOT NULL AND sqft_living > 0 THEN price / sqft_living END) AS avg_price_per_sqft
FROM lines GROUP BY zipcode
"""

REPEAT_SALE_APPRECIATION_SQL = f"""
WITH lines AS ({SALE_LINES_SQL}),
ranked AS (
  SELECT id, date, price, zipcode,
    row_number() OVER (PARTITION BY id, date
                       ORDER BY received_at DESC, price DESC NULLS LAST, zipcode DESC NULLS LAST) AS rn
  FROM lines WHERE id IS NOT NULL AND date IS NOT NULL),
sales AS (SELECT id, date, price, zipcode FROM ranked WHERE rn = 1 AND price > 0),
pairs AS (
  SELECT zipcode, date, price,
    lag(date) OVER (PARTITION BY id ORDER BY date) AS prev_date,
    lag(price) OVER (PARTITION BY id ORDER BY date) AS prev_price
  FROM sales)
SELECT zipcode, CAST(count(*) AS BIGINT) AS pairs,
       sum(date_diff('day', prev_date, date) / {DAYS_PER_YEAR}) AS years_held,
       exp(sum(ln(price / prev_price)) / sum(date_diff('day', prev_date, date) / {DAYS_PER_YEAR})) - 1 AS annual_change
FROM pairs WHERE prev_date IS NOT NULL GROUP BY zipcode
"""

ZIPCODE_SALE_VELOCITY_SQL = f"""
WITH lines AS ({SALE_LINES_SQL}),
sales AS (SELECT DISTINCT id, date FROM lines WHERE id IS NOT NULL AND date IS NOT NULL),
waits AS (SELECT id, date, date_diff('day', lag(date) OVER (PARTITION BY id ORDER BY date), date) AS wait FROM sales),
places AS (SELECT DISTINCT id, date, zipcode FROM lines)
SELECT zipcode, CAST(date_trunc('month', date) AS DATE) AS month, count(DISTINCT id) AS houses,
       CAST(median(wait) AS DOUBLE) AS median_days
FROM waits JOIN places USING (id, date) GROUP BY ALL
"""
