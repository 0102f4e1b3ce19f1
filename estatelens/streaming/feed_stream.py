"""Streaming ingestion and reports.

Files of the report feed land in an inbox folder.  A file source reads them in
arrival (modification-time) order, each file whole; a micro-batch holds one
or more whole files.  Progress and aggregation state live in the query's
checkpoint folder, so a stopped query restarts where it left off with no line
lost or counted twice.

Sinks are ``foreachBatch`` writers keyed by the micro-batch id: a batch that
is re-run after a failure overwrites exactly what its first attempt wrote.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from estatelens.functions import month_start
from estatelens.operators.cleaning import type_sale_lines, unparsable_price_rows
from estatelens.operators.reports import report_aggregate, split_reports
from estatelens.schema import RAW_SALE_SCHEMA, REPORT_FILES, SALE_FIELDS
from estatelens.sinks import publish_reports
from estatelens.sinks.csv import CSV_OPTIONS

BATCH_COLUMN = "batch_id"


def sale_feed_stream(spark: SparkSession, inbox: str, fmt: str = "parquet",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw report feed as a stream of the files landing in ``inbox``.

    ``fmt='parquet'``: files carry the 16 text fields plus ``src_file`` and
    ``received_at``.  ``fmt='csv'``: headerless delivered CSV files; ``src_file``
    is the file's path and ``received_at`` its modification time.
    """
    reader = spark.readStream.option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if fmt == "parquet":
        return reader.schema(RAW_SALE_SCHEMA).parquet(inbox)
    text_schema = ", ".join(f"`{c}` string" for c in SALE_FIELDS)
    raw = (reader.schema(text_schema).options(**{k: v for k, v in CSV_OPTIONS.items() if k != "multiLine"})
           .option("header", "false").csv(inbox))
    return raw.select(*SALE_FIELDS, F.col("_metadata.file_path").alias("src_file"),
                      F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("received_at"))


def _start(df: DataFrame, mode: str, checkpoint: str, handler: Callable[[DataFrame, int], None],
           trigger: dict | None, name: str | None) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def _write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{table}/{BATCH_COLUMN}={batch_id}")


def read_batched_table(spark: SparkSession, table: str, schema=None) -> DataFrame:
    """A table written batch by batch by these streams, without the batch column."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table).drop(BATCH_COLUMN)


def sales_ingest_stream(raw_stream: DataFrame, target: str, quarantine: str, checkpoint: str,
                        trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Type every arriving data line and append it to ``target`` exactly once.

    Lines whose price text is present but unreadable are also written to
    ``quarantine`` (and still land in ``target`` with a null price).
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(type_sale_lines(batch), target, batch_id)
        _write_batch(unparsable_price_rows(batch), quarantine, batch_id)

    return _start(raw_stream, "append", checkpoint, handle, trigger, name)


def _replace_table(df: DataFrame, table: str) -> None:
    df.write.mode("overwrite").parquet(table)


def price_stats_stream(raw_stream: DataFrame, table: str, checkpoint: str,
                       trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Keep ``table`` equal to the zipcode price statistics of all lines received so far.

    A streaming aggregation keeps one running state row per zipcode in the
    checkpoint; after each micro-batch the full (small) result replaces the table.
    """
    stats = type_sale_lines(raw_stream).groupBy("zipcode").agg(
        F.avg("price").alias("avg_price"), F.max("price").alias("max_price"),
        F.min("price").alias("min_price"), F.count("price").alias("house_count"))
    return _start(stats, "complete", checkpoint, lambda df, _: _replace_table(df, table), trigger, name)


def report_stream(raw_stream: DataFrame, dest: str, checkpoint: str, view_scores=None,
                  trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Keep the four published market reports current as feed files arrive.

    One streaming aggregation over the four key sets (grouping sets) keeps
    exactly the reports' groups as state.  After every micro-batch the four
    reports are split out of the result and republished with the same staged
    replacement as the batch job, so readers always see four complete files.
    """
    aggregate = report_aggregate(type_sale_lines(raw_stream), view_scores)

    def handle(batch: DataFrame, batch_id: int) -> None:
        snapshot = batch.cache()
        try:
            # A report's single writer would otherwise compute all groups in its one task.
            snapshot.count()
            reports = {REPORT_FILES[n]: df for n, df in split_reports(snapshot).items()}
            publish_reports(batch.sparkSession, reports, dest)
        finally:
            snapshot.unpersist()

    return _start(aggregate, "complete", checkpoint, handle, trigger, name)


def on_time_close(month: Column, grace_days: int = 30) -> Column:
    """00:00 of the day ``grace_days`` after the first day of the month following ``month``."""
    return F.date_add(F.add_months(month, 1), grace_days).cast("timestamp_ntz")


def on_time_monthly_sales_stream(raw_stream: DataFrame, table: str, checkpoint: str, grace_days: int = 30,
                                 trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Monthly sales per zipcode that close each month ``grace_days`` after it ends.

    A line counts in its month's ``sales``, ``priced`` and ``avg_price`` only if it
    arrived before the month closed; later arrivals only raise ``late``.  Whether
    a line is on time depends on its own dates alone, so a closed month's
    on-time figures never change again, whatever order lines arrive in.
    """
    lines = type_sale_lines(raw_stream).where(F.col("date").isNotNull())
    month = month_start("date")
    on_time = F.col("received_at") < on_time_close(month, grace_days)
    monthly = (lines.select("zipcode", month.alias("month"), "price", on_time.alias("_on_time"))
               .groupBy("zipcode", "month").agg(
                   F.count_if("_on_time").alias("sales"),
                   F.count(F.when(F.col("_on_time"), F.col("price"))).alias("priced"),
                   F.avg(F.when(F.col("_on_time"), F.col("price"))).alias("avg_price"),
                   F.count_if(~F.col("_on_time")).alias("late")))
    return _start(monthly, "complete", checkpoint, lambda df, _: _replace_table(df, table), trigger, name)
