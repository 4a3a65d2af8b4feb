"""Shared pieces of the DuckDB reference SQL that tests compare the analyses with.

The reference SQL restates each analysis in plain SQL over the tables
registered as views (``node_logs``, ``syslog_lines``, ``syslog_feed``); it
shares no code with the Spark implementation.
"""

from __future__ import annotations

#: Unicode white space as Python's ``\s`` (RE2's ``\s`` is ASCII only).
SQL_WS = r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
SQL_TOKEN = SQL_WS.replace("[", "[^", 1)

#: The integer hour of a valid ``hh:mm:ss`` clock, else NULL.
SQL_HOUR = (
    "CASE WHEN regexp_matches(log_time, '^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$') "
    "THEN CAST(substr(log_time, 1, 2) AS INTEGER) END"
)


def sql_clock_seconds(col: str) -> str:
    """Seconds since midnight of a valid clock column, else NULL."""
    return (
        f"CASE WHEN regexp_matches({col}, '^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$') "
        f"THEN CAST(substr({col}, 1, 2) AS BIGINT) * 3600 + CAST(substr({col}, 4, 2) AS BIGINT) * 60 "
        f"+ CAST(substr({col}, 7, 2) AS BIGINT) END"
    )


#: Error lines: error, failed or warning in any ASCII case.
SQL_IS_ERROR = (
    "coalesce(regexp_matches(content, '[eE][rR][rR][oO][rR]|[fF][aA][iI][lL][eE][dD]|[wW][aA][rR][nN][iI][nN][gG]'), false)"
)

#: 12 January in any year.
SQL_ON_DAY = "month_name = 'Jan' AND day_of_month = 12"

def sql_parsed(source: str = "syslog_lines", keep: str = "value") -> str:
    """A ``WITH`` prefix defining ``parsed``: ``source`` lines parsed into the eleven columns.

    Rejected lines give NULL columns. ``keep`` lists source columns carried along.
    """
    return rf"""
WITH src AS (
  SELECT {keep},
         coalesce(regexp_matches(value, '^-({SQL_WS}+{SQL_TOKEN}+){{7}}{SQL_WS}+{SQL_TOKEN}+:{SQL_WS}+.+$'), false) AS ok,
         regexp_extract(value,
           '^-{SQL_WS}+({SQL_TOKEN}+){SQL_WS}+({SQL_TOKEN}+){SQL_WS}+({SQL_TOKEN}+){SQL_WS}+({SQL_TOKEN}+){SQL_WS}+({SQL_TOKEN}+){SQL_WS}+({SQL_TOKEN}+){SQL_WS}+({SQL_TOKEN}+){SQL_WS}+({SQL_TOKEN}+):{SQL_WS}+(.*)$',
           ['epoch', 'log_date', 'host', 'month_name', 'day', 'log_time', 'location', 'tag', 'rest']) AS p
  FROM {source}
), parsed AS (
  SELECT {keep},
    CASE WHEN ok THEN '-' END AS label,
    CASE WHEN ok THEN p.epoch END AS epoch,
    CASE WHEN ok THEN p.log_date END AS log_date,
    CASE WHEN ok THEN p.host END AS host,
    CASE WHEN ok THEN p.month_name END AS month_name,
    CASE WHEN ok AND regexp_matches(p.day, '^[0-9]+$') THEN TRY_CAST(p.day AS INTEGER) END AS day_of_month,
    CASE WHEN ok THEN p.log_time END AS log_time,
    CASE WHEN ok THEN p.location END AS location,
    CASE WHEN ok THEN regexp_replace(p.tag, '\[[0-9]+\]', '', 'g') END AS component,
    CASE WHEN ok THEN TRY_CAST(NULLIF(regexp_extract(p.tag, '\[([0-9]+)\]', 1), '') AS INTEGER) END AS pid,
    CASE WHEN ok THEN (CASE WHEN p.rest = '' THEN right(value, 1) ELSE p.rest END) END AS content
  FROM src
)
"""


#: syslog_lines parsed into the eleven columns (NULL rows for rejected lines), with the raw value.
SQL_PARSED_LINES = sql_parsed()

SQL_LOG_COLUMNS = "label, epoch, log_date, host, month_name, day_of_month, log_time, location, component, pid, content"
