"""Column expressions: line grammar, clocks and the analyses' predicates.

Everything here is built from Spark's own functions (``parse_frame`` adds the
parsed columns to a DataFrame, the rest return a :class:`pyspark.sql.Column`),
so it runs inside whole-stage code generation with no Python worker.
"""

from logscope.functions.clock import (
    clock_seconds,
    hour_of,
    is_valid_clock,
    is_valid_date,
    local_timestamp,
    naive_epoch_seconds,
)
from logscope.functions.parse import alert_category, is_accepted, parse_frame
from logscope.functions.predicates import (
    is_cron,
    is_cron_component,
    is_error,
    is_failure,
    is_root_close,
    is_root_open,
    is_valid_row,
    on_day,
)

__all__ = [
    "alert_category",
    "clock_seconds",
    "hour_of",
    "is_accepted",
    "is_cron",
    "is_cron_component",
    "is_error",
    "is_failure",
    "is_root_close",
    "is_root_open",
    "is_valid_clock",
    "is_valid_date",
    "is_valid_row",
    "local_timestamp",
    "naive_epoch_seconds",
    "on_day",
    "parse_frame",
]
