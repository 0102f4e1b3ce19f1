"""The four market reports, the row count and the preview.

Each report is a preset of :func:`grouped_summary`.  Aggregates skip nulls, a
null key is a group of its own, and a group without a valid price keeps its
row with null statistics.  Spark plans every report as a partial (map-side)
aggregation followed by one exchange of per-task partial rows, so a hot key -
one zipcode holding a large share of the lines - costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelens.functions import coerce_measure
from estatelens.operators.cleaning import SALE_LINES_SQL, is_header_line
from estatelens.schema import SALE_FIELDS


def grouped_summary(df: DataFrame, keys: Sequence[str], measures: Mapping[str, Column]) -> DataFrame:
    """Group ``df`` by ``keys`` and compute the named aggregate ``measures``."""
    return df.groupBy(*keys).agg(*[m.alias(name) for name, m in measures.items()])


def _zipcode_measures() -> dict[str, Column]:
    return {
        "avg_price": F.avg("price"),
        "max_price": F.max("price"),
        "min_price": F.min("price"),
        "house_count": F.count("price"),
    }


def price_stats_by_zipcode(lines: DataFrame) -> DataFrame:
    """Mean, highest and lowest price and the number of priced lines per zipcode text."""
    return grouped_summary(lines, ["zipcode"], _zipcode_measures())


def features_by_bedrooms(lines: DataFrame) -> DataFrame:
    """Mean price, mean living area and line count per bedroom count."""
    return grouped_summary(lines, ["bedrooms"], {
        "avg_price": F.avg("price"),
        "avg_sqft": F.avg("sqft_living"),
        "count": F.count(F.lit(1)),
    })


def condition_grade_distribution(lines: DataFrame) -> DataFrame:
    """Line count per observed (condition, grade) pair, in long form."""
    return grouped_summary(lines, ["condition", "grade"], {"count": F.count(F.lit(1))})


def with_view_score(lines: DataFrame, view_scores: Mapping[str, float] | DataFrame | None) -> DataFrame:
    """The lines with a numeric ``_view_score``.

    ``None``: only numerals count, so label text gives null (the plain report).
    A mapping: label -> score.
    A DataFrame ``(view, score)`` with one row per label, of any size: it is joined.
    """
    if not isinstance(view_scores, DataFrame):
        return lines.withColumn("_view_score", coerce_measure("view", view_scores))
    scores = view_scores.select("view", F.col("score").cast("double").alias("_view_score"))
    return lines.join(scores, "view", "left")


def waterfront_summary(lines: DataFrame, view_scores=None) -> DataFrame:
    """Mean price, line count and mean view score per waterfront text."""
    return grouped_summary(with_view_score(lines, view_scores), ["waterfront"], {
        "avg_price": F.avg("price"),
        "count": F.count(F.lit(1)),
        "avg_view_score": F.avg("_view_score"),
    })


def row_count(raw: DataFrame) -> DataFrame:
    """Number of data lines (file header lines excluded) as a one-row ``n``."""
    return raw.agg(F.count_if(~is_header_line("id")).alias("n"))


def preview(lines: DataFrame, n: int = 5, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` lines in a stated order, numbered by ``rank``.

    Ordered by ``order_by`` (default: every column in order), ascending with
    nulls last.  ``orderBy().limit()`` plans as a per-task top-n followed by a
    merge of ``n`` rows per task, so no task sorts the whole table.
    """
    cols = list(order_by or lines.columns)
    ordering = [F.col(c).asc_nulls_last() for c in cols]
    top = lines.orderBy(*ordering).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*ordering)).alias("rank"), *lines.columns)


# Column order of each report, as published.
REPORT_COLUMNS: dict[str, tuple[str, ...]] = {
    "price_stats_by_zipcode": ("zipcode", "avg_price", "max_price", "min_price", "house_count"),
    "features_by_bedrooms": ("bedrooms", "avg_price", "avg_sqft", "count"),
    "condition_grade_distribution": ("condition", "grade", "count"),
    "waterfront_summary": ("waterfront", "avg_price", "count", "avg_view_score"),
}


REPORT_KEYS = ("zipcode", "bedrooms", "condition", "grade", "waterfront")
REPORT_KEY_SETS = (("zipcode",), ("bedrooms",), ("condition", "grade"), ("waterfront",))
# grouping_id of each report's key set: bit i (most significant first, in REPORT_KEYS order)
# is set when key i is rolled up.
REPORT_GROUPING_IDS = {"price_stats_by_zipcode": 0b01111, "features_by_bedrooms": 0b10111,
                       "condition_grade_distribution": 0b11001, "waterfront_summary": 0b11110}


def report_aggregate(lines: DataFrame, view_scores=None) -> DataFrame:
    """Every report's measures for the four key sets, in one ``groupingSets`` aggregation.

    Works on batch and streaming DataFrames alike.  ``_gid`` (the grouping id)
    tells the key sets apart, and a null key apart from a rolled-up one.
    """
    keyed = with_view_score(lines, view_scores).select(*REPORT_KEYS, "price", "sqft_living", "_view_score")
    return keyed.groupingSets([list(k) for k in REPORT_KEY_SETS], *REPORT_KEYS).agg(
        F.grouping_id(*REPORT_KEYS).alias("_gid"),
        F.avg("price").alias("avg_price"),
        F.max("price").alias("max_price"),
        F.min("price").alias("min_price"),
        F.count("price").alias("house_count"),
        F.avg("sqft_living").alias("avg_sqft"),
        F.count(F.lit(1)).alias("count"),
        F.avg("_view_score").alias("avg_view_score"),
    )


def split_reports(aggregate: DataFrame) -> dict[str, DataFrame]:
    """The four reports out of :func:`report_aggregate`'s result."""
    return {name: aggregate.where(F.col("_gid") == gid).select(*REPORT_COLUMNS[name])
            for name, gid in REPORT_GROUPING_IDS.items()}


def all_reports(lines: DataFrame, view_scores=None) -> dict[str, DataFrame]:
    """The four reports from a single scan and a single aggregation.

    The small aggregated result is cached and split into the four reports, so
    the feed is read once instead of four times.  The aggregation expands each
    line into four rows before the map-side partial aggregation, so only
    partial rows (one per task and group) are shuffled.
    """
    return split_reports(report_aggregate(lines, view_scores).cache())


# Report queries in DuckDB SQL over a view named house_sales_raw (and view_scale).
PRICE_STATS_BY_ZIPCODE_SQL = f"""
WITH lines AS ({SALE_LINES_SQL})
SELECT zipcode, avg(price) AS avg_price, max(price) AS max_price, min(price) AS min_price,
       CAST(count(price) AS BIGINT) AS house_count
FROM lines GROUP BY zipcode
"""

FEATURES_BY_BEDROOMS_SQL = f"""
WITH lines AS ({SALE_LINES_SQL})
SELECT bedrooms, avg(price) AS avg_price, avg(sqft_living) AS avg_sqft, CAST(count(*) AS BIGINT) AS count
FROM lines GROUP BY bedrooms
"""

CONDITION_GRADE_DISTRIBUTION_SQL = f"""
WITH lines AS ({SALE_LINES_SQL})
SELECT condition, grade, CAST(count(*) AS BIGINT) AS count
FROM lines GROUP BY condition, grade
"""

WATERFRONT_SUMMARY_SQL = f"""
WITH lines AS ({SALE_LINES_SQL})
SELECT waterfront, avg(price) AS avg_price, CAST(count(*) AS BIGINT) AS count,
       avg(CASE WHEN regexp_full_match(view, '[+-]?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST(view AS DOUBLE) END)
         AS avg_view_score
FROM lines GROUP BY waterfront
"""

WATERFRONT_SUMMARY_SCORED_SQL = f"""
WITH lines AS ({SALE_LINES_SQL})
SELECT l.waterfront, avg(l.price) AS avg_price, CAST(count(*) AS BIGINT) AS count,
       avg(CAST(s.score AS DOUBLE)) AS avg_view_score
FROM lines l LEFT JOIN view_scale s ON l.view = s.view
GROUP BY l.waterfront
"""

SALE_ROW_COUNT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n FROM house_sales_raw WHERE id IS DISTINCT FROM 'id'
"""

PREVIEW_SALES_SQL = f"""
WITH lines AS ({SALE_LINES_SQL})
SELECT CAST(row_number() OVER (ORDER BY {", ".join(c + " ASC NULLS LAST" for c in SALE_FIELDS + ("src_file", "received_at"))}) AS INTEGER) AS rank, *
FROM (SELECT * FROM lines
      ORDER BY {", ".join(c + " ASC NULLS LAST" for c in SALE_FIELDS + ("src_file", "received_at"))}
      LIMIT 5)
"""
