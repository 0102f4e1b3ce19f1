"""Writers: CSV report folders and single files, staged publishing, metric files."""

from estatelens.sinks.csv import (
    compact_csv,
    publish_reports,
    read_report_csv,
    write_csv,
)
from estatelens.sinks.text import read_metrics_lines, write_metrics

__all__ = [
    "compact_csv",
    "publish_reports",
    "read_metrics_lines",
    "read_report_csv",
    "write_csv",
    "write_metrics",
]
