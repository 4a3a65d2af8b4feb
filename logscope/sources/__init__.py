"""Readers and writers: raw text, the typed log table, and the message feed."""

from logscope.sources.logs import (
    LogTableSchemaError,
    convert_logs,
    logs_in_date_range,
    parse_logs,
    read_logs,
    write_logs,
)
from logscope.sources.raw import read_lines, read_raw

__all__ = [
    "LogTableSchemaError",
    "convert_logs",
    "logs_in_date_range",
    "parse_logs",
    "read_lines",
    "read_logs",
    "read_raw",
    "write_logs",
]
