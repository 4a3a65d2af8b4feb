"""Who opens root sessions, and when.

A root open is a line whose content contains ``session opened for user root``
(so ``rootadm`` matches too). Counting is per host name, the node that logged
the line. Leaders keep every host tied at the maximum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.functions.clock import hour_of
from logscope.functions.predicates import is_root_open, is_valid_row
from logscope.operators.hours import fill_hours
from logscope.operators.ranking import sort_small, top_ties
from logscope.plans.sql_fragments import SQL_HOUR, SQL_ON_DAY

HOUR = "hour_of_day"
#: Filler host name of an hour without root opens ("none"), as the charts labelled it.
NO_HOST = "Aucun"


def _opens(logs: DataFrame) -> DataFrame:
    return logs.filter(is_valid_row() & is_root_open())


def root_opens_by_hour_host(logs: DataFrame) -> DataFrame:
    """Root opens per (hour of day, host) over all dates."""
    return (
        _opens(logs)
        .groupBy(hour_of("log_time").alias(HOUR), "host")
        .agg(F.count(F.lit(1)).alias("session_count"))
    )


def top_root_hosts_by_hour(logs: DataFrame, dense: bool = False) -> DataFrame:
    """Hosts with the most root opens in each hour of day, ties kept, sorted by hour then host.

    With ``dense`` every hour 0-23 appears: hours without opens get one row
    (hour, ``Aucun``, 0) and the NULL hour is dropped.
    """
    top = top_ties(root_opens_by_hour_host(logs), [HOUR], "session_count")
    if dense:
        top = fill_hours(top, {"host": NO_HOST, "session_count": 0})
    return top.orderBy(F.col(HOUR).asc_nulls_last(), F.col("host").asc_nulls_last())


def tied_hosts_by_hour(logs: DataFrame) -> DataFrame:
    """Per hour 0-23 with root opens, the leading hosts sorted and joined by newlines."""
    top = top_ties(root_opens_by_hour_host(logs), [HOUR], "session_count").filter(F.col(HOUR).between(0, 23))
    labels = top.groupBy(HOUR).agg(F.array_join(F.sort_array(F.collect_list("host")), "\n").alias("hosts"))
    return sort_small(labels, HOUR)


def top_root_hosts_by_day_hour(logs: DataFrame) -> DataFrame:
    """Per (log_date, hour), the hosts with the most root opens, ties kept."""
    counts = (
        _opens(logs)
        .groupBy("log_date", hour_of("log_time").alias(HOUR), "host")
        .agg(F.count(F.lit(1)).alias("session_count"))
    )
    return top_ties(counts, ["log_date", HOUR], "session_count")


# --- reference SQL (DuckDB), restating each analysis for tests -----------------



def _opens_sql(where: str = "TRUE") -> str:
    return f"""
SELECT {SQL_HOUR} AS hour_of_day, host, count(*) AS session_count
FROM node_logs
WHERE label IS NOT NULL AND content LIKE '%session opened for user root%' AND {where}
GROUP BY ALL
"""


ROOT_OPENS_BY_HOUR_HOST_SQL = _opens_sql()

TOP_ROOT_HOSTS_BY_HOUR_SQL = f"""
SELECT hour_of_day, host, session_count FROM ({ROOT_OPENS_BY_HOUR_HOST_SQL})
QUALIFY session_count = max(session_count) OVER (PARTITION BY hour_of_day)
"""


def _dense_sql(where: str = "TRUE") -> str:
    return f"""
WITH top AS (
  SELECT hour_of_day, host, session_count FROM ({_opens_sql(where)})
  QUALIFY session_count = max(session_count) OVER (PARTITION BY hour_of_day)
)
SELECT h.hour_of_day::INTEGER AS hour_of_day,
       CASE WHEN t.hour_of_day IS NULL THEN 'Aucun' ELSE t.host END AS host,
       coalesce(t.session_count, 0)::BIGINT AS session_count
FROM range(24) AS h(hour_of_day) LEFT JOIN top t ON t.hour_of_day = h.hour_of_day
"""


TOP_ROOT_HOSTS_BY_HOUR_DENSE_SQL = _dense_sql()
TOP_ROOT_HOSTS_ON_DAY_SQL = _dense_sql(SQL_ON_DAY)

TIED_HOSTS_BY_HOUR_SQL = f"""
SELECT hour_of_day, string_agg(host, chr(10) ORDER BY host COLLATE "C") AS hosts
FROM ({TOP_ROOT_HOSTS_BY_HOUR_SQL}) WHERE hour_of_day BETWEEN 0 AND 23 GROUP BY hour_of_day
"""

TOP_ROOT_HOSTS_BY_DAY_HOUR_SQL = f"""
SELECT log_date, {SQL_HOUR} AS hour_of_day, host, count(*) AS session_count
FROM node_logs
WHERE label IS NOT NULL AND content LIKE '%session opened for user root%'
GROUP BY log_date, hour_of_day, host
QUALIFY session_count = max(session_count) OVER (PARTITION BY log_date, hour_of_day)
"""
