"""Incremental merge of arriving feed files into a table of current sales.

The table holds one row per sale ``(id, date)`` with the price and arrival of
its winning line: the line received last, and among lines received together
the highest price (null lowest).  That rule is a ``max`` over
``(received_at, price)``, which is associative and idempotent, so merging
files one at a time, several at once, or the same file twice all give the
same table.

Layout under the table folder::

    data/sale_month=<yyyy-MM-01>/   current sales, partitioned by month of sale
    _staging/<merge>/               the months that a merge rewrites, before they replace data/
    _ledger/<merge>/                the files of this merge, src_file and received_at; every so often all up to it
    _side_<name>/<merge>/           what the merge set aside, such as damaged lines
    _ready/<merge>                  written once both are whole
    _commits/<merge>                written last; marks the merge as complete

A merge only rewrites the months its new lines fall in: the affected months
are read (partition pruning), combined with the new lines, written to
staging, and swapped into ``data/`` with Spark's dynamic partition overwrite.
Its cost grows with the new lines and the months they touch, not with the
whole table.

Replacing months takes several steps, and a stop between them can leave some
missing from ``data/``.  They are still whole in staging, so the next merge first
repeats the replacement of a merge that was ready but not committed.  A merge that
was stopped before it was ready has changed nothing and is simply done anew.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.functions import month_start
from estatelens.sinks import fs

SALE_COLUMNS = "id bigint, date date, price double, received_at timestamp_ntz"
LEDGER_COLUMNS = "src_file string, received_at timestamp_ntz"
PARTITION = "sale_month"
WHOLE_LEDGER_EVERY = 50  # merges between two ledgers that list all files so far; bounds how many are read
OPEN_FILES = 32  # that a task writes at once; lines of further keys are sorted first
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def committed_versions(spark: SparkSession, table: str) -> list[int]:
    """Numbers of the committed merges of ``table``, ascending."""
    return sorted(_number(merge) for merge in _marked(spark, f"{table}/_commits"))


def _marked(spark: SparkSession, folder: str) -> list[str]:
    return [path.rsplit("/", 1)[-1] for path in fs.list_files(spark, folder)]


def _number(merge: str) -> int:
    """The running number with which a merge's name begins."""
    return int(merge.split("-")[0])


def _data(spark: SparkSession, table: str) -> DataFrame | None:
    if not fs.exists(spark, f"{table}/data"):
        return None
    return (spark.read.schema(f"{SALE_COLUMNS}, {PARTITION} date")
            .option("basePath", f"{table}/data").parquet(f"{table}/data"))


def current_sales(spark: SparkSession, table: str) -> DataFrame:
    """The current sales: one row per ``(id, date)`` (empty before the first merge)."""
    data = _data(spark, table)
    if data is None:
        return spark.createDataFrame([], SALE_COLUMNS)
    return data.select("id", "date", "price", "received_at")


def merged_files(spark: SparkSession, table: str) -> DataFrame:
    """Every file merged by a committed merge."""
    merges = _marked(spark, f"{table}/_commits")
    if not merges:
        return spark.createDataFrame([], LEDGER_COLUMNS)
    whole = max(map(_number, merges)) // WHOLE_LEDGER_EVERY * WHOLE_LEDGER_EVERY
    return (spark.read.schema(LEDGER_COLUMNS)
            .parquet(*[f"{table}/_ledger/{m}" for m in merges if _number(m) >= whole]).distinct())


def set_aside(spark: SparkSession, table: str, name: str, schema: str) -> DataFrame:
    """The rows that committed merges have set aside under a name."""
    paths = [f"{table}/_side_{name}/{merge}" for merge in _marked(spark, f"{table}/_commits")]
    there = [path for path in paths if fs.exists(spark, path)]
    return spark.read.schema(schema).parquet(*there) if there else spark.createDataFrame([], schema)


def _winners(df: DataFrame) -> DataFrame:
    """Grouped by month first, the sales come out in the order in which months are written."""
    best = F.max(F.struct("received_at", "price")).alias("_w")
    return df.groupBy(PARTITION, "id", "date").agg(best).select("id", "date", "_w.price", "_w.received_at", PARTITION)


def _publish(spark: SparkSession, table: str, merge: str) -> None:
    """Replace the months that a ready merge has staged, and commit it; doing so again changes nothing."""
    staging = f"{table}/_staging/{merge}"
    staged = (spark.read.schema(f"{SALE_COLUMNS}, {PARTITION} date")
              .option("basePath", staging).parquet(staging))
    (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(PARTITION).parquet(f"{table}/data"))
    fs.touch(spark, f"{table}/_commits/{merge}")


def finish_stopped_merge(spark: SparkSession, table: str) -> None:
    """Complete the merge that a stop interrupted while it replaced months, if there is one."""
    for merge in sorted({*_marked(spark, f"{table}/_ready")} - {*_marked(spark, f"{table}/_commits")}, key=_number):
        _publish(spark, table, merge)


def store_lines_by(lines: DataFrame, key: str, folder: str) -> DataFrame:
    """What merges need of typed lines, written once and partitioned by ``key``.

    Merges that each take the lines of one key then read only those, not the whole feed every time.
    A task keeps up to ``OPEN_FILES`` keys' files open, so it need not sort its lines by key in memory.
    """
    spark, needed = lines.sparkSession, lines.select("src_file", "id", "date", "price", "received_at", key)
    before = spark.conf.get(_OPEN_FILES_SETTING)
    spark.conf.set(_OPEN_FILES_SETTING, OPEN_FILES)
    try:
        needed.write.partitionBy(key).parquet(folder)
    finally:
        spark.conf.set(_OPEN_FILES_SETTING, before)
    return spark.read.schema(needed.schema).parquet(folder)


def merge_sale_files(spark: SparkSession, lines: DataFrame, table: str, files: DataFrame | None = None,
                     aside: Mapping[str, DataFrame] | None = None) -> int:
    """Merge the typed lines of files not yet merged into ``table``; returns files merged.

    ``lines`` are typed report-feed lines with ``src_file`` and ``received_at``.
    Lines without id or date are not sales and are left out.  ``files`` lists all files
    (``src_file``, ``received_at``) where some have no such line.  The tables ``aside`` are
    kept with the merge, for :func:`set_aside`.  One merge of a table runs at a time.
    """
    finish_stopped_merge(spark, table)
    versions = committed_versions(spark, table)
    number = versions[-1] + 1 if versions else 1
    merge = f"{number}-{uuid.uuid4().hex}"
    done = merged_files(spark, table)
    new = (lines.where(F.col("id").isNotNull() & F.col("date").isNotNull())
           .join(done.select("src_file"), on="src_file", how="left_anti")
           .select("src_file", "id", "date", "price", "received_at")).cache()
    listed = new if files is None else files.join(done.select("src_file"), on="src_file", how="left_anti")
    new_files = listed.groupBy("src_file").agg(F.min("received_at").alias("received_at")).cache()
    try:
        n_files = new_files.count()
        if n_files == 0:
            return 0
        fresh = new.select("id", "date", "price", "received_at", month_start("date").alias(PARTITION))
        months = [r[0] for r in fresh.select(PARTITION).distinct().collect()]
        current = _data(spark, table)
        if current is not None:
            fresh = fresh.unionByName(current.where(F.col(PARTITION).isin(months)))
        staging = f"{table}/_staging/{merge}"
        _winners(fresh).write.partitionBy(PARTITION).parquet(staging)
        ledger = done.unionByName(new_files) if number % WHOLE_LEDGER_EVERY == 0 else new_files
        ledger.write.parquet(f"{table}/_ledger/{merge}")
        for name, rows in (aside or {}).items():
            rows.write.parquet(f"{table}/_side_{name}/{merge}")
        fs.touch(spark, f"{table}/_ready/{merge}")
        _publish(spark, table, merge)
        fs.delete(spark, staging)
        return int(n_files)
    finally:
        new_files.unpersist()
        new.unpersist()


def _sql() -> str:
    from estatelens.operators.cleaning import SALE_LINES_SQL
    return f"""
WITH lines AS ({SALE_LINES_SQL}),
ranked AS (
  SELECT id, date, price, received_at,
    row_number() OVER (PARTITION BY id, date ORDER BY received_at DESC, price DESC NULLS LAST) AS rn
  FROM lines WHERE id IS NOT NULL AND date IS NOT NULL)
SELECT id, date, price, received_at FROM ranked WHERE rn = 1
"""


# The merged table after every file, in DuckDB SQL over a view named house_sales_raw.
CURRENT_SALES_SQL = _sql()
