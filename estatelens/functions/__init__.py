"""Column expressions shared by the feeds: numerals, prices, dates, missing values."""

from estatelens.functions.numerals import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    coerce_measure,
    is_missing_token,
    parse_currency,
    parse_decimal,
    parse_integer,
    strip_number_format,
    to_double_lenient,
)
from estatelens.functions.dates import parse_sale_date, month_start

__all__ = [
    "DECIMAL_PATTERN",
    "INTEGER_PATTERN",
    "coerce_measure",
    "is_missing_token",
    "month_start",
    "parse_currency",
    "parse_decimal",
    "parse_integer",
    "parse_sale_date",
    "strip_number_format",
    "to_double_lenient",
]
