"""Reading the feeds.

The feeds arrive either as Parquet tables of delivered text (one column per
field, all strings) or as the original CSV files.  Both readers return the
same all-string layout so that typing is done once, by name, with explicit
rules rather than by type inference.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatelens.schema import MISSING_TOKENS, SALE_FIELDS
from estatelens.sources.delivered import layout_fault, line_fields


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_sale_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report feed as delivered: 16 text fields plus ``src_file`` and ``received_at``."""
    return read_table(spark, data_dir, "house_sales_raw")


def read_training_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model feed as delivered: 16 text fields."""
    return read_table(spark, data_dir, "house_training_raw")


def read_view_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the view labels: ``view`` text and integer ``score``."""
    return read_table(spark, data_dir, "view_scale")


def scan_csv_positional(spark: SparkSession, path: str, header: bool = False,
                        names: Iterable[str] = SALE_FIELDS, skip_damaged: bool = False) -> DataFrame:
    """Read comma-separated files and bind the fields to ``names`` by position.

    Every field is text; ``"`` is both the quote and the escape character, as in the
    delivered files, whose fields hold no line breaks.  With ``header=False`` a file's
    header line becomes an ordinary row, which is how the report feed is delivered and why
    typing drops rows whose id is ``id``.

    Binding by position would silently shift fields where one is absent.  So reading stops
    with an error that names the file at a header line of any file with other names or
    another order, and at a line with another number of fields.  With ``skip_damaged`` such
    lines, but not such headers, are left out.
    """
    names = list(names)
    name_columns(spark.read.option("quote", '"').option("escape", '"').csv(path), names)  # tells at once, by one line
    line = F.col("value")
    is_header = F.translate(F.substring_index(line, ",", 1), '"', "") == names[0]
    fields = line_fields(line, names)
    fault = F.when(is_header, layout_fault(line, names))
    if not skip_damaged:
        fault = F.coalesce(fault, F.when(fields.isNull(), F.concat(F.lit("another number of fields in: "), line)))
    stop = F.raise_error(F.concat(F.col("_metadata.file_path"), F.lit(": "), fault))
    lines = spark.read.text(path).where(line != "")
    if header:
        lines = lines.where(~is_header | layout_fault(line, names).isNotNull())
    checked = lines.select(F.when(fault.isNotNull(), stop.cast(_text_struct(names))).otherwise(fields).alias("fields"))
    return checked.where("fields IS NOT NULL").select("fields.*")


def _text_struct(names: list[str]) -> T.StructType:
    return T.StructType([T.StructField(name, T.StringType()) for name in names])


def scan_csv_header(spark: SparkSession, path: str, names: Iterable[str] = SALE_FIELDS,
                    null_tokens: Iterable[str] = MISSING_TOKENS) -> DataFrame:
    """Read comma-separated files by header name.

    Header names are trimmed before they are matched, so a padded or reordered
    header still binds each field to its name.  Fields equal to one of
    ``null_tokens`` become null.  The result has the columns ``names`` in that
    order, all text; a name absent from the header raises an error.
    """
    raw = (spark.read.option("header", True).option("quote", '"').option("escape", '"')
           .option("inferSchema", False)
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .csv(path))
    by_trimmed = {c.strip(): c for c in raw.columns}
    names = list(names)
    missing = [n for n in names if n not in by_trimmed]
    if missing:
        from estatelens.sources.validation import MissingColumnError
        raise MissingColumnError(f"columns not in the header of {path}: {missing}")
    tokens = list(null_tokens)
    return raw.select([
        F.when(~F.col(f"`{by_trimmed[n]}`").isin(tokens), F.col(f"`{by_trimmed[n]}`")).alias(n)
        for n in names
    ])


def name_columns(df: DataFrame, names: Iterable[str] = SALE_FIELDS) -> DataFrame:
    """Give positional columns (``_c0``, ``_c1``, ...) their names; the count must match."""
    names = list(names)
    if len(df.columns) != len(names):
        from estatelens.sources.validation import MissingColumnError
        raise MissingColumnError(f"expected {len(names)} columns, found {len(df.columns)}")
    return df.toDF(*names)
