"""Sale-date parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from estatelens.schema import SALE_DATE_FORMAT


# The only accepted spelling of a sale date: eight digits, ``T``, six digits.
SALE_DATE_PATTERN = r"^[0-9]{8}T[0-9]{6}\z"


def parse_sale_date(c: str | Column, fmt: str = SALE_DATE_FORMAT,
                    pattern: str = SALE_DATE_PATTERN) -> Column:
    """Read ``yyyyMMdd'T'HHmmss`` text as a date; other spellings and impossible dates give null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(pattern), F.to_date(F.try_to_timestamp(c, F.lit(fmt))))


def month_start(c: str | Column) -> Column:
    """First day of the calendar month of a date."""
    c = F.col(c) if isinstance(c, str) else c
    return F.trunc(c, "month")
