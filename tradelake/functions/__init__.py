"""Column expressions shared by the operators; all are built-in Spark expressions."""

from tradelake.functions.csvtext import field_count, parse_csv_line, quoted_free
from tradelake.functions.dates import drop_date_from_name, drop_file_name, drop_name_pattern
from tradelake.functions.numeric import (
    decimal_mean,
    decimal_sum,
    nan_to_null,
    parse_number,
)
from tradelake.functions.text import title_case, trim_spaces

__all__ = [
    "decimal_mean",
    "decimal_sum",
    "drop_date_from_name",
    "drop_file_name",
    "drop_name_pattern",
    "field_count",
    "nan_to_null",
    "parse_csv_line",
    "parse_number",
    "quoted_free",
    "title_case",
    "trim_spaces",
]
