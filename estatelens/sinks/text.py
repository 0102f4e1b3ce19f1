"""The model's metric file: two labelled lines of text."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.sinks import fs

MSE_LABEL = "Mean Squared Error: "
R2_LABEL = "R² Score: "


def _number(c: str):
    return F.coalesce(F.col(c).cast("string"), F.lit("nan"))


def write_metrics(spark: SparkSession, metrics: DataFrame, path: str) -> str:
    """Replace the text file ``path`` with ``Mean Squared Error: <mse>`` and ``R² Score: <r2>``.

    ``metrics`` is the one-row ``(mse, r2)`` table; a null metric is written
    as ``nan``.  The lines are formatted by Spark and written by one task to a
    staging folder, then moved into place.
    """
    lines = metrics.select(F.explode(F.array(
        F.concat(F.lit(MSE_LABEL), _number("mse")),
        F.concat(F.lit(R2_LABEL), _number("r2")))).alias("value"))
    staging = f"{path}._staging_{uuid.uuid4().hex}"
    lines.coalesce(1).write.mode("overwrite").option("lineSep", "\n").text(staging)
    try:
        fs.replace(spark, fs.single_part(spark, staging, ".txt"), path)
    finally:
        fs.delete(spark, staging)
    return path


def read_metrics_lines(spark: SparkSession, path: str) -> DataFrame:
    """The metric file's lines as ``(position, line)``; position follows the label order."""
    text = spark.read.text(path)
    position = F.when(F.col("value").startswith(MSE_LABEL), 1).when(F.col("value").startswith(R2_LABEL), 2)
    return text.select(position.cast("int").alias("position"), F.col("value").alias("line"))
