"""Data-quality profiles and delivery audits of the feeds.

A profile unpivots the fields into ``(field, text)`` pairs, collapses repeated
texts with a partial aggregation (so a hot value costs one row per task), and
then summarises each field.  Both steps are ordinary grouped aggregations; no
field's values are ever gathered into one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.operators.cleaning import (
    SALE_LINES_SQL,
    UNPARSABLE_PRICE_ROWS_SQL,
    data_lines,
    is_header_line,
    is_unparsable_price,
    training_field,
    typed_field,
)
from estatelens.schema import MISSING_TOKENS, SALE_FIELDS, TEXT_FIELDS


def field_profile(df: DataFrame, fields: Sequence[str], is_missing: Callable[[str, Column], Column],
                  is_unreadable: Callable[[str, Column], Column], rows_name: str = "lines") -> DataFrame:
    """Per field: row count, missing rows, unreadable rows and distinct present texts.

    ``is_missing(field, text)`` and ``is_unreadable(field, text)`` are boolean
    expressions of one field's text.  They depend on the text alone, so they
    are evaluated once per distinct ``(field, text)`` after repeated texts have
    collapsed in a partial aggregation, not once per cell.
    """
    cells = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("text")) for f in fields]))
    per_text = (df.select(cells.alias("cell")).select("cell.*")
                .groupBy("field", "text").agg(F.count(F.lit(1)).alias("n")))

    def by_field(rule: Callable[[str, Column], Column]) -> Column:
        expr = None
        for f in fields:
            cond, value = F.col("field") == f, rule(f, F.col("text"))
            expr = F.when(cond, value) if expr is None else expr.when(cond, value)
        return expr

    flagged = per_text.select("field", "n", by_field(is_missing).alias("missing"),
                              by_field(is_unreadable).alias("unreadable"))
    summary = flagged.groupBy("field").agg(
        F.sum("n").alias(rows_name),
        F.sum(F.when(F.col("missing"), F.col("n")).otherwise(0)).alias("missing"),
        F.sum(F.when(F.col("unreadable"), F.col("n")).otherwise(0)).alias("unreadable"),
        F.count_if(~F.col("missing")).alias("distinct_values"),
    )
    return summary.select("field", rows_name, "missing", "unreadable", "distinct_values")


def sale_feed_profile(raw: DataFrame) -> DataFrame:
    """Profile of the report feed's data lines, one row per delivered field.

    missing: null or empty text.  unreadable: present text whose typed value is
    null (never for the four text fields).  distinct_values: distinct present texts.
    """
    def missing(f: str, text: Column) -> Column:
        return text.isNull() | (text == "")

    def unreadable(f: str, text: Column) -> Column:
        if f in TEXT_FIELDS:
            return F.lit(False)
        return ~missing(f, text) & typed_field(f, text).isNull()

    return field_profile(data_lines(raw), SALE_FIELDS, missing, unreadable, "lines")


def model_feed_profile(raw: DataFrame, tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Pre-flight profile of the model feed; never raises.

    missing: null or a missing-value token.  unreadable: present text that the
    model job cannot read as its column's number (the job would stop on it).
    """
    def missing(f: str, text: Column) -> Column:
        return text.isNull() | text.isin(list(tokens))

    def unreadable(f: str, text: Column) -> Column:
        if f == "date" or f in TEXT_FIELDS:
            return F.lit(False)
        return ~missing(f, text) & training_field(f, strict=False, tokens=tokens, text=text).isNull()

    return field_profile(raw, SALE_FIELDS, missing, unreadable, "rows")


def feed_file_audit(raw: DataFrame, late_after_days: int = 30, bad_prices: bool = False) -> DataFrame:
    """Per delivered file: arrival time, data lines, header lines and late lines.

    A data line is late when its sale date lies more than ``late_after_days``
    days before the calendar date of the file's arrival.  ``bad_prices`` adds the
    number of unreadable prices.
    """
    header = is_header_line("id")
    sale_date = typed_field("date")
    late = ~header & (sale_date < F.date_sub(F.to_date("received_at"), late_after_days))
    return raw.groupBy("src_file").agg(
        F.min("received_at").alias("received_at"),
        F.count_if(~header).alias("lines"),
        F.count_if(header).alias("header_lines"),
        F.count_if(late).alias("late_lines"),
        F.count_if(~header & is_unparsable_price()).alias("bad_prices"),
    ).select("src_file", "received_at", "lines", "header_lines", "late_lines", *(["bad_prices"] if bad_prices else []))


def stale_file_alerts(raw: DataFrame, standard_errors: float = 3.0, late_after_days: int = 30) -> DataFrame:
    """Files whose share of late lines or of unreadable prices is far above the whole feed's.

    Far means more than ``standard_errors`` standard errors of a share over as many
    lines as the file has, so small files need a larger excess than large ones.
    """
    files = feed_file_audit(raw, late_after_days, bad_prices=True).where("lines > 0")
    usual = files.agg(F.struct(*[(F.sum(c) / F.sum("lines")).alias(c) for c in ("late_lines", "bad_prices")])).scalar()

    def alert(count: str) -> Column:
        rate = usual[count]
        return F.col(count) / F.col("lines") > rate + standard_errors * F.sqrt(rate * (1 - rate) / F.col("lines"))

    return (files.select("src_file", "received_at", "lines", "late_lines", "bad_prices",
                         alert("late_lines").alias("late_alert"), alert("bad_prices").alias("price_alert"))
            .where("late_alert OR price_alert"))


# Report-feed profile in DuckDB SQL: the typed lines keep each raw text as raw_<field>.
SALE_FEED_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{f}' AS field, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE raw_{f} IS NULL OR raw_{f} = '') AS BIGINT) AS missing,
       CAST({"0" if f in TEXT_FIELDS else f"count(*) FILTER (WHERE raw_{f} <> '' AND {f} IS NULL)"} AS BIGINT) AS unreadable,
       CAST(count(DISTINCT CASE WHEN raw_{f} <> '' THEN raw_{f} END) AS BIGINT) AS distinct_values
FROM typed"""
    for f in SALE_FIELDS
)
SALE_FEED_PROFILE_SQL = (
    "WITH typed AS (SELECT "
    + ", ".join(f"raw_{f}" for f in SALE_FIELDS)
    + ", " + ", ".join(SALE_FIELDS)
    + " FROM (" + SALE_LINES_SQL.replace(
        "SELECT\n", "SELECT\n" + "".join(f"  {f} AS raw_{f},\n" for f in SALE_FIELDS), 1)
    + "))\n" + SALE_FEED_PROFILE_SQL
)

# Delivery audit in DuckDB SQL.
FEED_FILE_AUDIT_SQL = r"""
SELECT src_file, min(received_at) AS received_at,
  CAST(count(*) FILTER (WHERE id IS DISTINCT FROM 'id') AS BIGINT) AS lines,
  CAST(count(*) FILTER (WHERE id = 'id') AS BIGINT) AS header_lines,
  CAST(count(*) FILTER (WHERE id IS DISTINCT FROM 'id'
     AND regexp_full_match(date, '[0-9]{8}T[0-9]{6}')
     AND CAST(try_strptime(date, '%Y%m%dT%H%M%S') AS DATE) < CAST(received_at AS DATE) - INTERVAL 30 DAY) AS BIGINT)
    AS late_lines
FROM house_sales_raw GROUP BY src_file
"""

STALE_FILE_ALERTS_SQL = f"""
WITH bad AS (SELECT src_file, count(*) AS n FROM ({UNPARSABLE_PRICE_ROWS_SQL}) GROUP BY src_file),
files AS (SELECT a.src_file, received_at, lines, late_lines, CAST(coalesce(n, 0) AS BIGINT) AS bad_prices
          FROM ({FEED_FILE_AUDIT_SQL}) a LEFT JOIN bad USING (src_file) WHERE lines > 0),
usual AS (SELECT sum(late_lines) / sum(lines) AS late, sum(bad_prices) / sum(lines) AS bad FROM files),
judged AS (SELECT files.*, late_lines / lines > late + 3 * sqrt(late * (1 - late) / lines) AS late_alert,
                  bad_prices / lines > bad + 3 * sqrt(bad * (1 - bad) / lines) AS price_alert FROM files, usual)
SELECT * FROM judged WHERE late_alert OR price_alert
"""


def _model_profile_sql() -> str:
    from estatelens.operators.cleaning import TRAINING_ROWS_SQL
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
    parts = []
    for f in SALE_FIELDS:
        absent = f"(raw_{f} IS NULL OR raw_{f} IN ({tokens}))"
        unreadable = "0" if f == "date" or f in TEXT_FIELDS else \
            f"count(*) FILTER (WHERE NOT {absent} AND {f} IS NULL)"
        parts.append(f"""SELECT '{f}' AS field, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE {absent}) AS BIGINT) AS missing,
       CAST({unreadable} AS BIGINT) AS unreadable,
       CAST(count(DISTINCT CASE WHEN NOT {absent} THEN raw_{f} END) AS BIGINT) AS distinct_values
FROM typed""")
    typed = TRAINING_ROWS_SQL.replace("SELECT\n", "SELECT\n" + "".join(f"  {f} AS raw_{f},\n" for f in SALE_FIELDS), 1)
    return f"WITH typed AS ({typed})\n" + "\nUNION ALL\n".join(parts)


# Model-feed profile in DuckDB SQL over a view named house_training_raw.
MODEL_FEED_PROFILE_SQL = _model_profile_sql()
