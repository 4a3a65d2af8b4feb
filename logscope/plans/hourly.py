"""Activity by hour of day: line counts, cron load, error share, distinct hosts.

The hour comes from the node's wall clock ``log_time`` (never from the UTC
epoch); a line whose clock is not a valid ``hh:mm:ss`` falls in the NULL hour,
which is kept as a group of its own. Two-level averages count per (date, hour)
first; both levels are hash aggregates with map-side partial aggregation, so a
busy day or node never concentrates raw rows in one task. Hour-of-day reports
come back sorted by hour (NULL hour last); they have at most 25 rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.functions.clock import hour_of
from logscope.functions.predicates import is_cron, is_error, is_valid_row
from logscope.operators.ranking import sort_small
from logscope.plans.sql_fragments import SQL_HOUR, SQL_IS_ERROR, SQL_ON_DAY

HOUR = "hour_of_day"


def _valid(logs: DataFrame) -> DataFrame:
    return logs.filter(is_valid_row())


def cron_count_by_day_hour(logs: DataFrame) -> DataFrame:
    """Cron lines (component or content contains ``cron``) per (log_date, hour)."""
    return (
        _valid(logs)
        .filter(is_cron())
        .groupBy("log_date", hour_of("log_time").alias(HOUR))
        .agg(F.count(F.lit(1)).alias("cron_count"))
    )


def cron_avg_by_hour(logs: DataFrame) -> DataFrame:
    """Mean cron lines per hour of day over the dates with cron lines in that hour.

    Date-hours without cron lines are not counted as zeros.
    """
    averages = cron_count_by_day_hour(logs).groupBy(HOUR).agg(F.avg("cron_count").alias("avg_cron_count"))
    return sort_small(averages, F.col(HOUR).asc_nulls_last())


def log_count_by_day_hour(logs: DataFrame) -> DataFrame:
    """Log lines per (log_date, hour)."""
    return (
        _valid(logs)
        .groupBy("log_date", hour_of("log_time").alias(HOUR))
        .agg(F.count(F.lit(1)).alias("line_count"))
    )


def log_avg_by_hour(logs: DataFrame) -> DataFrame:
    """Mean log lines per hour of day over the dates with lines in that hour."""
    averages = log_count_by_day_hour(logs).groupBy(HOUR).agg(F.avg("line_count").alias("avg_log_count"))
    return sort_small(averages, F.col(HOUR).asc_nulls_last())


def hour_counts(logs: DataFrame) -> DataFrame:
    """Log lines per hour of day, unordered; also runs as a streaming aggregate."""
    return _valid(logs).groupBy(hour_of("log_time").alias(HOUR)).agg(F.count(F.lit(1)).alias("activity_count"))


def log_count_by_hour(logs: DataFrame) -> DataFrame:
    """Log lines per hour of day over all dates; hours without lines are absent."""
    return sort_small(hour_counts(logs), F.col(HOUR).asc_nulls_last())


def error_lines_by_hour(logs: DataFrame) -> DataFrame:
    """Per hour: all lines, error lines (error/failed/warning in any case) and their share."""
    return (
        _valid(logs)
        .groupBy(hour_of("log_time").alias(HOUR))
        .agg(F.count(F.lit(1)).alias("total_lines"), F.count_if(is_error()).alias("error_lines"))
        .withColumn("error_share", F.col("error_lines") / F.col("total_lines"))
    )


def approx_distinct_hosts_by_hour(logs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct hosts per hour of day (HyperLogLog++, relative error ``rsd``).

    The sketch is a fixed-size buffer per hour, merged across tasks, so memory
    does not grow with the number of hosts.
    """
    return (
        _valid(logs)
        .groupBy(hour_of("log_time").alias(HOUR))
        .agg(F.approx_count_distinct("host", rsd).alias("host_count"))
    )


# --- reference SQL (DuckDB), restating each analysis for tests -----------------


CRON_COUNT_BY_DAY_HOUR_SQL = f"""
SELECT log_date, {SQL_HOUR} AS hour_of_day, count(*) AS cron_count
FROM node_logs
WHERE label IS NOT NULL AND (component LIKE '%cron%' OR content LIKE '%cron%')
GROUP BY ALL
"""

CRON_AVG_BY_HOUR_SQL = f"""
SELECT hour_of_day, avg(cron_count)::DOUBLE AS avg_cron_count
FROM ({CRON_COUNT_BY_DAY_HOUR_SQL}) GROUP BY hour_of_day
"""

LOG_COUNT_BY_DAY_HOUR_SQL = f"""
SELECT log_date, {SQL_HOUR} AS hour_of_day, count(*) AS line_count
FROM node_logs WHERE label IS NOT NULL GROUP BY ALL
"""

LOG_AVG_BY_HOUR_SQL = f"""
SELECT hour_of_day, avg(line_count)::DOUBLE AS avg_log_count
FROM ({LOG_COUNT_BY_DAY_HOUR_SQL}) GROUP BY hour_of_day
"""

LOG_COUNT_BY_HOUR_SQL = f"""
SELECT {SQL_HOUR} AS hour_of_day, count(*) AS activity_count
FROM node_logs WHERE label IS NOT NULL GROUP BY ALL
"""

LOG_COUNT_BY_HOUR_ON_DAY_SQL = f"""
SELECT {SQL_HOUR} AS hour_of_day, count(*) AS activity_count
FROM node_logs WHERE label IS NOT NULL AND {SQL_ON_DAY} GROUP BY ALL
"""

ERROR_LINES_BY_HOUR_SQL = f"""
SELECT {SQL_HOUR} AS hour_of_day, count(*) AS total_lines,
       count(*) FILTER (WHERE {SQL_IS_ERROR}) AS error_lines,
       (count(*) FILTER (WHERE {SQL_IS_ERROR}))::DOUBLE / count(*) AS error_share
FROM node_logs WHERE label IS NOT NULL GROUP BY ALL
"""
