"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estatelens.session import work_folder

BATCH_BYTES = "2m"  # what a task passes to Python at once; both sides hold a copy
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


class Scratch:
    """A fresh folder for the tables of one run.

    Tables are written as Parquet, which cuts lineage: a lost executor costs a
    reread, not the work before it.  ``drop`` removes a table that this object wrote.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark, self.folder, self._count = spark, work_folder(spark, purpose), 0
        self._paths: dict[int, str] = {}

    def keep(self, df: DataFrame) -> DataFrame:
        """The rows as a table of this folder."""
        self._count += 1
        path = f"{self.folder}/{self._count}"
        before = self.spark.conf.get(_BATCH_SETTING)
        self.spark.conf.set(_BATCH_SETTING, BATCH_BYTES)
        try:
            df.write.parquet(path)
        finally:
            self.spark.conf.set(_BATCH_SETTING, before)
        kept = self.spark.read.schema(df.schema).parquet(path)
        self._paths[id(kept)] = path
        self._held = [*getattr(self, "_held", []), kept]
        return kept

    def drop(self, *tables: DataFrame) -> None:
        """Remove tables that nothing reads any more."""
        jvm = self.spark.sparkContext._jvm
        for table in tables:
            path = jvm.org.apache.hadoop.fs.Path(self._paths.pop(id(table)))
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
