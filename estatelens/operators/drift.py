"""How far the values of two tables have drifted apart, field by field.

Both tables are reduced to the counts of each different value.  For numbers the counts are
then summed in order of the values, over ranges that are divided among tasks, so no field
is sorted in one task however many values it has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.operators.cleaning import SALE_LINES_SQL, TRAINING_ROWS_SQL
from estatelens.operators.running import in_ranges, running
from estatelens.schema import LABEL_FIELDS, MODEL_COLUMNS


def _value_counts(rows: DataFrame, fields: Sequence[str], labels: Sequence[str], side: str) -> DataFrame:
    """Each field's different values, as number or label, and how many rows have them."""
    cells = F.array(*[F.struct(
        F.lit(name).alias("field"), (F.lit(None) if name in labels else F.col(name)).cast("double").alias("number"),
        (F.col(name) if name in labels else F.lit(None)).cast("string").alias("label")) for name in fields])
    return (rows.select(F.explode(cells).alias("cell")).groupBy("cell.field", "cell.number", "cell.label")
            .agg(F.count("*").alias("n")).select("field", "number", "label", *[
                F.col("n").alias(s) if s == side else F.lit(0).cast("long").alias(s) for s in ("n_a", "n_b")]))


def field_drift(a: DataFrame, b: DataFrame, fields: Sequence[str] = MODEL_COLUMNS,
                labels: Sequence[str] = LABEL_FIELDS) -> DataFrame:
    """Per field the share of missing values in ``a`` and ``b``, and the drift of the present ones, from 0 to 1.

    For numbers the drift is the largest difference between the shares of values up to any
    number; for ``labels`` it is half the summed difference of their shares.  It is null
    where a table has no present value, and a share is null where it has no rows.
    """
    counts = (_value_counts(a, fields, labels, "n_a").union(_value_counts(b, fields, labels, "n_b"))
              .groupBy("field", "number", "label").agg(F.sum("n_a").alias("n_a"), F.sum("n_b").alias("n_b")))
    ranges = in_ranges(counts, ["field"], ["number", "label"])
    present = F.col("number").isNotNull() | F.col("label").isNotNull()
    sums = ranges.groupBy("field").agg(*[f(F.when(c, F.col(n))).alias(name) for f, c, n, name in (
        (F.sum, F.lit(True), "n_a", "all_a"), (F.sum, F.lit(True), "n_b", "all_b"),
        (F.sum, present, "n_a", "there_a"), (F.sum, present, "n_b", "there_b"))])
    so_far = running(ranges.where(present), ["field"], ["number", "label"], sum_a=F.col("n_a"), sum_b=F.col("n_b"))
    # One row per field, so joining the sums moves no counts.
    apart = so_far.join(F.broadcast(sums), "field").groupBy("field").agg(
        F.max(F.abs(F.try_divide("sum_a", "there_a") - F.try_divide("sum_b", "there_b"))).alias("up_to"),
        F.sum(F.abs(F.try_divide("n_a", "there_a") - F.try_divide("n_b", "there_b"))).alias("each"))
    named = a.sparkSession.createDataFrame([(name, name in labels) for name in fields], "field string, is_label boolean")
    return named.join(F.broadcast(sums), "field", "left").join(apart, "field", "left").select(
        "field", F.try_divide(F.col("all_a") - F.coalesce("there_a", F.lit(0)), "all_a").alias("missing_trained"),
        F.try_divide(F.col("all_b") - F.coalesce("there_b", F.lit(0)), "all_b").alias("missing_scored"),
        F.when((F.col("there_a") > 0) & (F.col("there_b") > 0),
               F.when(F.col("is_label"), F.col("each") / 2).otherwise(F.col("up_to"))).alias("drift"))


def _sql() -> str:
    parts = []
    for name in MODEL_COLUMNS:
        both = (f"SELECT {name} AS v, count(*) FILTER (side = 'a') AS a, count(*) FILTER (side = 'b') AS b "
                f"FROM (SELECT {name}, 'a' AS side FROM trained UNION ALL SELECT {name}, 'b' FROM scored) GROUP BY ALL")
        shares = f"SELECT v, a / (SELECT count({name}) FROM trained) AS a, b / (SELECT count({name}) FROM scored) AS b " \
                 f"FROM ({both}) WHERE v IS NOT NULL"
        drift = (f"SELECT sum(abs(a - b)) / 2 FROM ({shares})" if name in LABEL_FIELDS else
                 f"SELECT max(abs(a - b)) FROM (SELECT sum(a) OVER (ORDER BY v) AS a, sum(b) OVER (ORDER BY v) AS b FROM ({shares}))")
        parts.append(f"SELECT '{name}' AS field, (SELECT 1 - count({name}) / count(*) FROM trained) AS missing_trained, "
                     f"(SELECT 1 - count({name}) / count(*) FROM scored) AS missing_scored, ({drift}) AS drift")
    return (f"WITH trained AS ({TRAINING_ROWS_SQL}), scored AS ({SALE_LINES_SQL})\n" + "\nUNION ALL\n".join(parts))


# Drift between the model feed and the report feed in DuckDB SQL over house_training_raw and house_sales_raw.
MODEL_INPUT_DRIFT_SQL = _sql()
