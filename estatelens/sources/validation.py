"""Guards run before a job reports on a feed."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


class FeedError(RuntimeError):
    """Base class of the feed checks' errors."""


class MissingSourceError(FeedError):
    """The source path does not exist."""


class EmptySourceError(FeedError):
    """The source exists but holds no data lines."""


class MissingColumnError(FeedError, ValueError):
    """A required column is absent."""


def source_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (Hadoop-compatible) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def require_source(spark: SparkSession, path: str) -> None:
    if not source_exists(spark, path):
        raise MissingSourceError(f"source not found: {path}")


def validate_input(df: DataFrame, required: Iterable[str] = ("price",)) -> DataFrame:
    """Stop on missing columns or an empty table; return ``df`` unchanged otherwise.

    The emptiness check is ``isEmpty``, which stops at the first row instead of
    counting the table.
    """
    absent = [c for c in required if c not in df.columns]
    if absent:
        raise MissingColumnError(f"required columns missing: {absent}")
    if df.isEmpty():
        raise EmptySourceError("source has no data lines")
    return df
