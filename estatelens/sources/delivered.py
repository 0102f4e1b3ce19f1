"""Lines and fields of delivered CSV files, with a guard for files and lines of another shape.

Binding fields by position shifts prices into bedrooms as soon as a field is absent.
So a file is only accepted if its header line names exactly the expected fields in their
order, and a line only if it has as many fields.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.schema import SALE_FIELDS

_DAMAGED = "_damaged"


def line_fields(line: Column | str, names: Sequence[str] = SALE_FIELDS) -> Column:
    """The fields of one CSV line as a struct of texts; null if it has another number of fields.

    ``"`` quotes a field and doubles a quote inside it; an empty field is null.
    """
    schema = ", ".join(f"`{name}` string" for name in (*names, _DAMAGED))
    parsed = F.from_csv(line, F.lit(schema), {
        "quote": '"', "escape": '"', "mode": "PERMISSIVE", "columnNameOfCorruptRecord": _DAMAGED,
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"})
    return F.when(parsed[_DAMAGED].isNull(), F.struct(*[parsed[name].alias(name) for name in names]))


def layout_fault(header: Column | str, names: Sequence[str] = SALE_FIELDS) -> Column:
    """Why a header line doesn't name exactly these fields in this order; null if it does."""
    header = F.col(header) if isinstance(header, str) else header
    fields, expected = line_fields(header, names), F.array(*map(F.lit, names))
    right = F.lit(True)
    for name in names:
        right &= fields[name].eqNullSafe(F.lit(name))
    found = F.split(F.translate(header, '"', ""), ",")
    absent, other = F.array_except(expected, found), F.array_except(found, expected)
    return (F.when(header.isNull(), "no header line").when(F.coalesce(right, F.lit(False)), F.lit(None))
            .when(F.size(absent) > 0, F.concat(F.lit("fields missing from the header: "), F.array_join(absent, ", ")))
            .when(F.size(other) > 0, F.concat(F.lit("unknown fields in the header: "), F.array_join(other, ", ")))
            .otherwise("fields of the header in another order"))


def file_lines(files: DataFrame, names: Sequence[str] = SALE_FIELDS) -> DataFrame:
    """The lines of whole files (``src_file``, ``received_at``, ``content``) after their headers.

    Returns ``src_file``, ``received_at``, ``line_number`` (the header is 1), ``line``,
    ``fields`` (null for a damaged line) and ``fault``, the reason to refuse the whole file.
    Line feeds, with or without a carriage return, end lines, and empty lines don't count.  A
    file that holds no further line has one row, whose ``line`` is null.
    """
    lines = F.filter(F.split(F.col("content"), "\r?\n"), lambda line: line != "")
    whole = files.select("src_file", "received_at", lines.alias("lines")).select(
        "src_file", "received_at", layout_fault(F.get("lines", F.lit(0)), names).alias("fault"),
        F.slice("lines", 2, F.greatest(F.size("lines"), F.lit(1))).alias("lines"))
    return (whole.select("src_file", "received_at", "fault", F.posexplode_outer("lines").alias("at", "line"))
            .select("src_file", "received_at", (F.col("at") + 2).alias("line_number"), "line",
                    line_fields("line", names).alias("fields"), "fault"))
