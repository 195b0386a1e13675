"""Sources and sinks: input tables, file-name parsing, stage text and writers."""

from tidewater.sources.file_names import folder_of, is_csv_name, with_name_parts
from tidewater.sources.sinks import (
    write_csv_with_header,
    write_delimited_text,
    write_lines,
    write_parquet,
)
from tidewater.sources.stage_text import (
    REPORT_NAMES,
    normalize_delimiters,
    read_monthly_lines,
    read_series_text,
    read_trend_report,
)
from tidewater.sources.tables import SCHEMAS, read_table, read_text_files, table_path

__all__ = [
    "REPORT_NAMES", "SCHEMAS", "folder_of", "is_csv_name", "normalize_delimiters",
    "read_monthly_lines", "read_series_text", "read_table", "read_text_files",
    "read_trend_report", "table_path", "with_name_parts", "write_csv_with_header",
    "write_delimited_text", "write_lines", "write_parquet",
]
