"""The daily report job: validate the feed, compute the four reports, publish them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.functions import to_double_lenient
from estatelens.operators.cleaning import is_header_line, type_sale_lines
from estatelens.operators.reports import all_reports
from estatelens.schema import REPORT_FILES, SALE_FIELDS
from estatelens.sinks import publish_reports
from estatelens.sources.feeds import scan_csv_positional
from estatelens.sources.validation import (
    EmptySourceError,
    MissingColumnError,
    require_source,
)


def read_feed(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The report feed at ``path``: a Parquet table of text fields, or with ``csv`` headerless delivered files.

    Of CSV files, ``src_file`` is the path and ``received_at`` the modification time.
    """
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt != "csv":
        raise ValueError(f"unknown feed format: {fmt}")
    return scan_csv_positional(spark, path, header=False, names=SALE_FIELDS).select(
        *SALE_FIELDS, F.col("_metadata.file_path").alias("src_file"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("received_at"))


def validate_sale_feed(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Check a report feed before reporting; returns one row ``(lines, priced)``.

    Raises :class:`MissingSourceError` when ``path`` does not exist,
    :class:`MissingColumnError` when the feed has no price field, and
    :class:`EmptySourceError` when it has no data lines.  Both counts come from
    one aggregation over the feed.
    """
    raw = check_source(spark, path, fmt)
    row = raw.agg(F.count_if(~is_header_line("id")).alias("lines"),
                  F.count(F.when(~is_header_line("id"), to_double_lenient("price"))).alias("priced")).first()
    if not row["lines"]:
        raise EmptySourceError(f"no data lines in {path}")
    return spark.createDataFrame([(int(row["lines"]), int(row["priced"]))], "lines bigint, priced bigint")


def check_source(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raise on a missing source or one without a price field; return the raw feed (no scan yet)."""
    require_source(spark, path)
    raw = read_feed(spark, path, fmt)
    if "price" not in raw.columns:
        raise MissingColumnError(f"no price column in {path}")
    return raw


def refresh_reports(spark: SparkSession, source: str, dest: str, fmt: str = "parquet",
                    view_scores=None) -> DataFrame:
    """Recompute the four market reports from ``source`` and publish them in ``dest``.

    Files: ``price_stats_by_zipcode_final.csv``, ``house_features_analysis_final.csv``,
    ``condition_distribution_final.csv`` and ``waterfront_analysis_final.csv``.
    A missing source or price field stops the job before any scan.  The four
    reports come from one scan and one aggregation, and the emptiness check
    reads the line count off that aggregation's (cached, small) result, so the
    feed is read exactly once; an empty feed stops the job before anything is
    written.  Publishing stages all four before replacing any.  Returns
    ``(report, rows)`` per file.
    """
    raw = check_source(spark, source, fmt)
    reports = all_reports(type_sale_lines(raw), view_scores)
    lines = reports["waterfront_summary"].agg(F.sum("count")).first()[0]
    if not lines:
        raise EmptySourceError(f"no data lines in {source}")
    named = {REPORT_FILES[name]: df for name, df in reports.items()}
    return publish_reports(spark, named, dest)


def _sql() -> tuple[str, str]:
    from estatelens.operators.cleaning import SALE_LINES_SQL
    validate = f"""
WITH lines AS ({SALE_LINES_SQL})
SELECT CAST(count(*) AS BIGINT) AS lines, CAST(count(price) AS BIGINT) AS priced FROM lines
"""
    refresh = f"""
WITH lines AS ({SALE_LINES_SQL})
SELECT 'price_stats_by_zipcode' AS report, CAST(count(DISTINCT zipcode) + max(CASE WHEN zipcode IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS rows FROM lines
UNION ALL
SELECT 'house_features_analysis', CAST(count(DISTINCT bedrooms) + max(CASE WHEN bedrooms IS NULL THEN 1 ELSE 0 END) AS BIGINT) FROM lines
UNION ALL
SELECT 'condition_distribution', CAST((SELECT count(*) FROM (SELECT DISTINCT condition, grade FROM lines)) AS BIGINT)
UNION ALL
SELECT 'waterfront_analysis', CAST(count(DISTINCT waterfront) + max(CASE WHEN waterfront IS NULL THEN 1 ELSE 0 END) AS BIGINT) FROM lines
"""
    return validate, refresh


# Feed check and published row counts in DuckDB SQL over a view named house_sales_raw.
VALIDATE_SALE_FEED_SQL, REFRESH_REPORTS_SQL = _sql()
