"""Typing the raw feeds.

The report feed is read without a header, so each delivered file contributes
one header line whose ``id`` field is the text ``id``.  Typing drops those lines
and gives every field its type with explicit, non-raising rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.functions import (
    is_missing_token,
    parse_currency,
    parse_decimal,
    parse_integer,
    parse_sale_date,
    to_double_lenient,
)
from estatelens.schema import MISSING_TOKENS, SALE_FIELDS, SALE_TYPES

HEADER_ID = "id"


def is_header_line(id_col: str | Column = "id") -> Column:
    """A file header line read as data: its id field holds the text ``id``."""
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    return c.eqNullSafe(HEADER_ID)


def data_lines(raw: DataFrame) -> DataFrame:
    """Rows of the raw report feed that are not file header lines."""
    return raw.where(~is_header_line("id"))


def typed_field(name: str, text: Column | None = None) -> Column:
    """The report feed's typing rule for one field."""
    c = F.col(name) if text is None else text
    t = SALE_TYPES[name]
    if name == "price":
        return to_double_lenient(c).alias(name)
    if name == "date":
        return parse_sale_date(c).alias(name)
    if t.typeName() in ("long", "integer"):
        return parse_integer(c, t.simpleString()).alias(name)
    if t.typeName() == "double":
        return parse_decimal(c).alias(name)
    return c.alias(name)


def type_sale_lines(raw: DataFrame) -> DataFrame:
    """Typed sale lines: header lines dropped, the 16 fields typed, delivery columns kept.

    Text fields (waterfront, view, condition, zipcode) are kept exactly as given.
    Unreadable text becomes null; nothing raises.  Repeated lines stay.
    """
    extra = [c for c in ("src_file", "received_at") if c in raw.columns]
    return data_lines(raw).select([typed_field(c) for c in SALE_FIELDS] + extra)


def clean_report_price(raw: DataFrame) -> DataFrame:
    """Per data line: the id text, the price text as given, and the cleaned price."""
    return data_lines(raw).select(
        F.col("id"), F.col("price").alias("price_text"), to_double_lenient("price").alias("price"))


def is_unparsable_price(price: str = "price") -> Column:
    """True for a price text that is present but is no number once quotes, commas and spaces go.

    Null and empty prices are missing rather than bad.
    """
    stripped = F.translate(F.col(price), '", ', "")
    return F.col(price).isNotNull() & (stripped != "") & parse_decimal(stripped).isNull()


def unparsable_price_rows(raw: DataFrame) -> DataFrame:
    """Data lines whose price text is present but unreadable."""
    return (data_lines(raw).where(is_unparsable_price())
            .select("src_file", "received_at", "id", F.col("price").alias("price_text")))


def missing_to_null(c: str | Column, tokens=MISSING_TOKENS) -> Column:
    """The field, or null where it is missing by the token rule."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~is_missing_token(c, tokens), c)


# How the model feed reads each numeric column once missing tokens are null.
_MONEY_FIELDS = ("price", "sqft_living", "sqft_lot")


def training_field(name: str, strict: bool = True, tokens=MISSING_TOKENS, text: Column | None = None) -> Column:
    """The model feed's typing rule for one field (of column ``name``, or of ``text``)."""
    c = missing_to_null(F.col(name) if text is None else text, tokens)
    t = SALE_TYPES[name]
    if name in ("date",) or t.typeName() == "string":
        return c.alias(name)
    if name in _MONEY_FIELDS:
        return parse_currency(c, strict=strict).alias(name)
    value = (parse_integer(c, t.simpleString()) if t.typeName() in ("long", "integer")
             else parse_decimal(c))
    if strict:
        value = F.when(c.isNotNull() & value.isNull(),
                       F.raise_error(F.concat(F.lit(f"unreadable number in {name}: "), c))
                       .cast(t)).otherwise(value)
    return value.alias(name)


def type_training_rows(raw: DataFrame, strict: bool = True, tokens=MISSING_TOKENS, keep=()) -> DataFrame:
    """Typed model rows: missing tokens become null, money and areas lose ``$`` and ``,``.

    ``date`` and the label columns stay text.  With ``strict`` (the default) a
    present but unreadable number stops the job with an error.  Columns to ``keep`` stay as they are.
    """
    return raw.select([training_field(c, strict, tokens) for c in SALE_FIELDS] + list(keep))


# Typed report-feed lines in DuckDB SQL over a view named house_sales_raw.
SALE_LINES_SQL = r"""
SELECT
  CASE WHEN regexp_full_match(id, '[+-]?[0-9]+') THEN TRY_CAST(id AS BIGINT) END AS id,
  CASE WHEN regexp_full_match(date, '[0-9]{8}T[0-9]{6}')
       THEN CAST(try_strptime(date, '%Y%m%dT%H%M%S') AS DATE) END AS date,
  CASE WHEN regexp_full_match(replace(replace(replace(price, '"', ''), ',', ''), ' ', ''), '[+-]?[0-9]+(\.[0-9]+)?')
       THEN TRY_CAST(replace(replace(replace(price, '"', ''), ',', ''), ' ', '') AS DOUBLE) END AS price,
  CASE WHEN regexp_full_match(bedrooms, '[+-]?[0-9]+') THEN TRY_CAST(bedrooms AS INTEGER) END AS bedrooms,
  CASE WHEN regexp_full_match(bathrooms, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(bathrooms AS DOUBLE) END AS bathrooms,
  CASE WHEN regexp_full_match(sqft_living, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(sqft_living AS DOUBLE) END AS sqft_living,
  CASE WHEN regexp_full_match(sqft_lot, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(sqft_lot AS DOUBLE) END AS sqft_lot,
  CASE WHEN regexp_full_match(floors, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(floors AS DOUBLE) END AS floors,
  waterfront,
  view,
  condition,
  CASE WHEN regexp_full_match(grade, '[+-]?[0-9]+') THEN TRY_CAST(grade AS INTEGER) END AS grade,
  CASE WHEN regexp_full_match(yr_built, '[+-]?[0-9]+') THEN TRY_CAST(yr_built AS INTEGER) END AS yr_built,
  zipcode,
  CASE WHEN regexp_full_match(lat, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(lat AS DOUBLE) END AS lat,
  CASE WHEN regexp_full_match(long, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(long AS DOUBLE) END AS long,
  src_file,
  received_at
FROM house_sales_raw
WHERE id IS DISTINCT FROM 'id'
"""

# The cleaned price of each data line, in DuckDB SQL.
CLEAN_REPORT_PRICE_SQL = r"""
SELECT id, price AS price_text,
  CASE WHEN regexp_full_match(replace(replace(replace(price, '"', ''), ',', ''), ' ', ''), '[+-]?[0-9]+(\.[0-9]+)?')
       THEN TRY_CAST(replace(replace(replace(price, '"', ''), ',', ''), ' ', '') AS DOUBLE) END AS price
FROM house_sales_raw
WHERE id IS DISTINCT FROM 'id'
"""

# Quarantined price lines, in DuckDB SQL.
UNPARSABLE_PRICE_ROWS_SQL = r"""
SELECT src_file, received_at, id, price AS price_text
FROM house_sales_raw
WHERE id IS DISTINCT FROM 'id'
  AND price IS NOT NULL
  AND replace(replace(replace(price, '"', ''), ',', ''), ' ', '') <> ''
  AND NOT regexp_full_match(replace(replace(replace(price, '"', ''), ',', ''), ' ', ''), '[+-]?[0-9]+(\.[0-9]+)?')
"""


def _training_sql() -> str:
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
    dec = r"'[+-]?[0-9]+(\.[0-9]+)?'"
    intp = "'[+-]?[0-9]+'"
    parts = []
    for c in SALE_FIELDS:
        present = f"CASE WHEN {c} IS NULL OR {c} IN ({tokens}) THEN NULL ELSE {c} END"
        t = SALE_TYPES[c].typeName()
        if t == "string" or c == "date":
            parts.append(f"  {present} AS {c}")
            continue
        text = f"replace(replace({present}, '$', ''), ',', '')" if c in _MONEY_FIELDS else present
        sql_type = {"long": "BIGINT", "integer": "INTEGER", "double": "DOUBLE"}[t]
        pattern = intp if t in ("long", "integer") else dec
        parts.append(f"  CASE WHEN regexp_full_match({text}, {pattern}) THEN TRY_CAST({text} AS {sql_type}) END AS {c}")
    return "SELECT\n" + ",\n".join(parts) + "\nFROM house_training_raw"


# Typed model-feed rows in DuckDB SQL over a view named house_training_raw.
TRAINING_ROWS_SQL = _training_sql()
