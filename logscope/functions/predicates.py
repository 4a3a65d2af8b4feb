"""Row predicates of the analyses.

Substring tests are case-sensitive unless stated otherwise, exactly as the
analyses define them: "cron" matches ``anacron`` and ``crontab`` but not
``CROND``; a failure is the lower-case word ``failed``; an error line matches
``error``, ``failed`` or ``warning`` in any case. A NULL field makes a predicate
NULL, which filters and ``count_if`` treat as false, so the all-NULL rows of
rejected lines never pass. The predicates stay plain comparisons so that the
Parquet scan receives them as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ROOT_OPEN = "session opened for user root"
ROOT_CLOSE = "session closed for user root"
# ASCII case-insensitive; Java's (?i) without (?u) folds ASCII letters only.
ERROR_PATTERN = "(?i)error|failed|warning"


def is_valid_row(label: str = "label") -> Column:
    """Rows of accepted lines; rejected lines are stored with a NULL label."""
    return F.col(label).isNotNull()


def is_cron() -> Column:
    """Component or content contains ``cron`` (case-sensitive)."""
    return F.col("component").contains("cron") | F.col("content").contains("cron")


def is_cron_component() -> Column:
    """Component alone contains ``cron`` (a cron job line)."""
    return F.col("component").contains("cron")


def is_root_open() -> Column:
    """Content opens a root session (also matches users such as ``rootadm``)."""
    return F.col("content").contains(ROOT_OPEN)


def is_root_close() -> Column:
    """Content closes a root session."""
    return F.col("content").contains(ROOT_CLOSE)


def is_failure() -> Column:
    """Content contains ``failed`` in lower case; ``Failed`` does not count."""
    return F.col("content").contains("failed")


def is_error() -> Column:
    """Content contains ``error``, ``failed`` or ``warning`` ignoring ASCII case."""
    return F.col("content").rlike(ERROR_PATTERN)


def on_day(month: str = "Jan", day: int = 12) -> Column:
    """Rows stamped with one calendar day by the node, in any year."""
    return (F.col("month_name") == F.lit(month)) & (F.col("day_of_month") == F.lit(day))
