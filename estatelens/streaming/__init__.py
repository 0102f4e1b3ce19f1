"""Structured Streaming jobs over report-feed files as they land."""

from estatelens.streaming.feed_stream import (
    on_time_monthly_sales_stream,
    price_stats_stream,
    read_batched_table,
    report_stream,
    sale_feed_stream,
    sales_ingest_stream,
)

__all__ = [
    "on_time_monthly_sales_stream",
    "price_stats_stream",
    "read_batched_table",
    "report_stream",
    "sale_feed_stream",
    "sales_ingest_stream",
]
