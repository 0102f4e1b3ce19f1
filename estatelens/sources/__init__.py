"""Readers for the raw feeds and the checks that guard them."""

from estatelens.sources.feeds import (
    name_columns,
    read_sale_feed,
    read_table,
    read_training_feed,
    read_view_scale,
    scan_csv_header,
    scan_csv_positional,
    table_path,
)
from estatelens.sources.validation import (
    EmptySourceError,
    MissingColumnError,
    MissingSourceError,
    validate_input,
)

__all__ = [
    "EmptySourceError",
    "MissingColumnError",
    "MissingSourceError",
    "name_columns",
    "read_sale_feed",
    "read_table",
    "read_training_feed",
    "read_view_scale",
    "scan_csv_header",
    "scan_csv_positional",
    "table_path",
    "validate_input",
]
