"""Failing components: lines whose content contains ``failed`` (lower case)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.functions.predicates import is_failure, is_valid_row
from logscope.operators.ranking import top_k
from logscope.plans.sql_fragments import SQL_ON_DAY


def _failures(logs: DataFrame) -> DataFrame:
    return logs.filter(is_valid_row() & is_failure())


def failure_count_by_component(logs: DataFrame) -> DataFrame:
    """Failure lines per component; the empty component is a value of its own."""
    return _failures(logs).groupBy("component").agg(F.count(F.lit(1)).alias("failure_count"))


def top_failing_components(logs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` components with the most failure lines, ties by name (code-point order)."""
    return top_k(failure_count_by_component(logs), "failure_count", "component", k)


def failures_by_component_day(logs: DataFrame) -> DataFrame:
    """Failure lines per (log_date, component), to follow failure trends."""
    return _failures(logs).groupBy("log_date", "component").agg(F.count(F.lit(1)).alias("failure_count"))


def component_failure_hosts(logs: DataFrame) -> DataFrame:
    """Per failing component: failure lines, and distinct hosts and nodes reporting them.

    The two exact distinct counts are planned as one aggregate over an
    ``Expand`` of (component, host) and (component, location) pairs, each
    de-duplicated map-side before the shuffle.
    """
    return _failures(logs).groupBy("component").agg(
        F.count(F.lit(1)).alias("failure_count"),
        F.countDistinct("host").alias("host_count"),
        F.countDistinct("location").alias("location_count"),
    )


# --- reference SQL (DuckDB), restating each analysis for tests -----------------


FAILURE_COUNT_BY_COMPONENT_SQL = """
SELECT component, count(*) AS failure_count FROM node_logs
WHERE label IS NOT NULL AND content LIKE '%failed%' GROUP BY component
"""

TOP_FAILING_COMPONENTS_SQL = f"""
SELECT * FROM ({FAILURE_COUNT_BY_COMPONENT_SQL})
ORDER BY failure_count DESC, component COLLATE "C" ASC LIMIT 10
"""

TOP_FAILING_COMPONENTS_ON_DAY_SQL = f"""
SELECT component, count(*) AS failure_count FROM node_logs
WHERE label IS NOT NULL AND {SQL_ON_DAY} AND content LIKE '%failed%' GROUP BY component
ORDER BY failure_count DESC, component COLLATE "C" ASC LIMIT 10
"""

FAILURES_BY_COMPONENT_DAY_SQL = """
SELECT log_date, component, count(*) AS failure_count FROM node_logs
WHERE label IS NOT NULL AND content LIKE '%failed%' GROUP BY ALL
"""

COMPONENT_FAILURE_HOSTS_SQL = """
SELECT component, count(*) AS failure_count, count(DISTINCT host) AS host_count,
       count(DISTINCT location) AS location_count
FROM node_logs WHERE label IS NOT NULL AND content LIKE '%failed%' GROUP BY component
"""
