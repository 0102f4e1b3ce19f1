"""CSV report files.

``write_csv`` writes a folder of part files (one writer per partition, so it
scales with the data).  ``compact_csv`` and ``publish_reports`` make single
files, which means one writer task: they are meant for report-sized tables
such as the grouped market reports, whose size is bounded by their number of
groups.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from estatelens.sinks import fs

# Options shared by the writer and the reader so that text round-trips exactly:
# '"' quotes and escapes, spaces are kept, null is an empty field.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "multiLine": "true",
}
# Read with another mark for null, an empty field stays apart from an empty text, which is written as "".
CSV_READ_OPTIONS = CSV_OPTIONS | {"nullValue": "\u0001"}
# Writer-only options.
CSV_WRITE_OPTIONS = {k: v for k, v in CSV_OPTIONS.items() if k != "multiLine"}


def write_csv(df: DataFrame, path: str) -> None:
    """Replace folder ``path`` with CSV part files, each starting with a header line."""
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def read_report_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read CSV written by this module back by header; ``schema`` types the columns.

    Only files ending in ``.csv`` are read, so markers and other files beside
    them are ignored.  Empty text and null read back as what they were.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS).option("pathGlobFilter", "*.csv")
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "false")
    return reader.csv(path)


def _write_single(df: DataFrame, folder: str) -> None:
    df.coalesce(1).write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(folder)


def compact_csv(spark: SparkSession, directory: str, output_file: str) -> str:
    """Merge the ``*.csv`` part files of ``directory`` into ``output_file``.

    Every part's header is read as a header, so the output has exactly one
    header line followed by every data line once.  Fields are read as text and
    written back unchanged.  Returns ``output_file``.
    """
    parts = read_report_csv(spark, directory)
    staging = f"{output_file}._staging_{uuid.uuid4().hex}"
    _write_single(parts, staging)
    try:
        fs.replace(spark, fs.single_part(spark, staging, ".csv"), output_file)
    finally:
        fs.delete(spark, staging)
    return output_file


def publish_reports(spark: SparkSession, reports: Mapping[str, DataFrame], dest: str) -> DataFrame:
    """Publish each report ``NAME`` as ``dest/NAME_final.csv``; returns rows ``(report, rows)``.

    All reports are first written to a staging folder inside ``dest``.  Only
    when every one has been written are earlier files of the same names
    replaced, each in one step: however a run ends, the old or the new file is
    there.  A failure or an interruption while replacing brings the old set back.
    Other files in ``dest`` are never touched.
    """
    dest = dest.rstrip("/")
    fs.mkdirs(spark, dest)
    staging = f"{dest}/_staging_{uuid.uuid4().hex}"
    counts: dict[str, int] = {}
    try:
        staged: dict[str, str] = {}
        for name, df in reports.items():
            folder = f"{staging}/{name}"
            _write_single(df, folder)
            staged[name] = fs.single_part(spark, folder, ".csv")
            counts[name] = read_report_csv(spark, folder).count()
        before: dict[str, str | None] = {}
        try:
            for name, part in staged.items():
                target = f"{dest}/{name}_final.csv"
                backup = f"{staging}/{name}.previous.csv" if fs.exists(spark, target) else None
                if backup:
                    fs.copy(spark, target, backup)
                before[target] = backup
                fs.replace(spark, part, target)
        except BaseException:
            for target, backup in before.items():
                if backup:
                    fs.replace(spark, backup, target)
                else:
                    fs.delete(spark, target, recursive=False)
            raise
    finally:
        fs.delete(spark, staging)
    return spark.createDataFrame([(n, int(c)) for n, c in counts.items()], "report string, rows bigint")
