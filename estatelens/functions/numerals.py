"""Reading numbers out of delivered text.

All rules are built-in Spark expressions (regular expressions and ``try_cast``),
so they stay inside whole-stage code generation and never raise on bad text
under ANSI mode unless a caller asks for it.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from estatelens.schema import MISSING_TOKENS

# A plain decimal numeral: optional sign, digits, optional point and fraction.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# A plain integer numeral: optional sign and digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_number_format(c: str | Column) -> Column:
    """Remove every double quote, comma and space (U+0020); keep everything else."""
    return F.translate(_col(c), '", ', "")


def parse_decimal(c: str | Column) -> Column:
    """Read text as a plain decimal numeral; anything else gives null."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def parse_integer(c: str | Column, type_name: str = "int") -> Column:
    """Read text as an integer numeral of ``type_name``; anything else (or overflow) gives null."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast(type_name))


def to_double_lenient(c: str | Column) -> Column:
    """The report feed's price rule: strip quotes, commas and spaces, then read a plain decimal."""
    return parse_decimal(strip_number_format(c))


def is_missing_token(c: str | Column, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """True where the field is null or exactly one of the missing-value ``tokens``."""
    c = _col(c)
    return c.isNull() | c.isin(list(tokens))


def parse_currency(c: str | Column, strict: bool = True) -> Column:
    """Remove ``$`` and ``,`` and read a decimal numeral (the model feed's money and area rule).

    Null stays null.  With ``strict`` a present text that is no numeral raises an
    error naming the value, so a bad feed stops the job instead of turning into
    silent gaps.
    """
    c = _col(c)
    value = parse_decimal(F.translate(c, "$,", ""))
    if not strict:
        return value
    return F.when(c.isNotNull() & value.isNull(),
                  F.raise_error(F.concat(F.lit("unreadable number: "), c)).cast("double")
                  ).otherwise(value)


def coerce_measure(c: str | Column, scores: Mapping[str, float] | None = None) -> Column:
    """Turn a text measure into a number for averaging.

    Without ``scores`` only numerals count (a label such as ``No View`` gives null,
    which is what averaging label text does).  With ``scores`` a label is looked
    up in that map; unknown labels give null.
    """
    c = _col(c)
    if scores is None:
        return parse_decimal(c)
    pairs = []
    for k, v in scores.items():
        pairs += [F.lit(k), F.lit(float(v))]
    return F.try_element_at(F.create_map(*pairs), c)
