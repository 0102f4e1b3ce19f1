"""Daily intake of delivered CSV files into the table of current sales.

A file whose header line has another layout is refused as a whole.  In the others, lines
with another number of fields are damaged and set aside, as are copies of lines whose price
can't be read.  All other lines are merged.  What was refused or set aside is written
with the merge and becomes visible with it, so a stop at any step leaves no file half taken in.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.operators.cleaning import is_unparsable_price, type_sale_lines
from estatelens.plans import merge_job
from estatelens.sources.delivered import file_lines

REFUSED_COLUMNS = "src_file string, received_at timestamp_ntz, reason string"
QUARANTINE_COLUMNS = "src_file string, received_at timestamp_ntz, line_number int, line string, reason string"


def take_in_files(spark: SparkSession, files: DataFrame, table: str) -> int:
    """Merge the files (``src_file``, ``received_at``, ``content``) that ``table`` doesn't have; returns their number.

    Refused files count as taken in: they are recorded once, and a corrected delivery
    needs a name of its own.
    """
    merge_job.finish_stopped_merge(spark, table)
    known = merge_job.merged_files(spark, table).select("src_file")
    new = files.join(known, "src_file", "left_anti")
    lines = file_lines(new).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        accepted = lines.where("fault IS NULL AND line IS NOT NULL")
        whole = accepted.where("fields IS NOT NULL")
        aside = {
            "refused": lines.where("fault IS NOT NULL").groupBy("src_file", "received_at")
            .agg(F.first("fault").alias("reason")),
            "quarantine": accepted.where("fields IS NULL").withColumn("reason", F.lit("another number of fields"))
            .union(whole.where(is_unparsable_price("fields.price")).withColumn("reason", F.lit("unreadable price")))
            .select("src_file", "received_at", "line_number", "line", "reason")}
        typed = type_sale_lines(whole.select("fields.*", "src_file", "received_at"))
        return merge_job.merge_sale_files(spark, typed, table, new.select("src_file", "received_at"), aside)
    finally:
        lines.unpersist()


def refused_files(spark: SparkSession, table: str) -> DataFrame:
    """Every refused file with the reason."""
    return merge_job.set_aside(spark, table, "refused", REFUSED_COLUMNS)


def quarantined_lines(spark: SparkSession, table: str) -> DataFrame:
    """Every damaged line, and every line with an unreadable price (whose sale is merged without one)."""
    return merge_job.set_aside(spark, table, "quarantine", QUARANTINE_COLUMNS)
