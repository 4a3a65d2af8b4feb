"""Data quality: what the parser rejects, alert lines, duplicates, field consistency.

Raw-line reports take a DataFrame with a ``value`` column (``read_raw`` or
``read_lines``); table reports take the stored log table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logscope.functions.clock import epoch_seconds, is_valid_clock, is_valid_date, naive_epoch_seconds
from logscope.functions.parse import alert_category, is_accepted, parse_frame, token_at
from logscope.functions.predicates import is_error, is_valid_row
from logscope.plans.sql_fragments import SQL_IS_ERROR, SQL_LOG_COLUMNS, SQL_PARSED_LINES, SQL_WS
from logscope.schema import LOG_COLUMNS

#: English month abbreviations, January first, as nodes stamp them.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def rejected_lines(raw: DataFrame) -> DataFrame:
    """Raw lines the conversion cannot parse, unchanged, repeats kept."""
    return raw.filter(~is_accepted("value")).select("value")


def parse_quality_summary(raw: DataFrame) -> DataFrame:
    """One row: lines read, accepted, rejected, labelled (alert) lines, and accepted
    lines with a missing pid, day or valid clock. One pass over the input."""
    parsed = parse_frame(raw, "value", keep=["value"])
    ok = F.col("label").isNotNull()
    return parsed.agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(ok).alias("accepted_lines"),
        F.count_if(~ok).alias("rejected_lines"),
        F.count_if(~ok & alert_category("value").isNotNull()).alias("alert_lines"),
        F.count_if(ok & F.col("pid").isNull()).alias("null_pid_lines"),
        F.count_if(ok & F.col("day_of_month").isNull()).alias("null_day_lines"),
        F.count_if(ok & ~is_valid_clock("log_time")).alias("null_hour_lines"),
    )


def alert_counts_by_category(raw: DataFrame) -> DataFrame:
    """Alert lines per category, with the number of distinct hosts (fourth token) raising it."""
    return (
        raw.select(alert_category("value").alias("category"), token_at("value", 3).alias("_host"))
        .filter(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("line_count"), F.countDistinct("_host").alias("host_count"))
    )


def alert_incidents(raw: DataFrame, gap_s: int = 3600) -> DataFrame:
    """Per category, alerts at most ``gap_s`` seconds apart as one incident, whatever their host.

    Only distinct alert times are put in order, one day at a time; the days of a
    category are then joined at their edges, so no task holds more than a day of it.
    Alert lines without a time of 1 to 18 digits are left out.
    """
    time = F.col("_time")
    alerts = (
        raw.select(alert_category("value").alias("category"), token_at("value", 1).alias("_time"), token_at("value", 3).alias("_host"))
        .filter(F.col("category").isNotNull() & F.col("_time").rlike(r"^[0-9]{1,18}\z"))
        .groupBy("category", time.cast("long").alias("_time"), "_host")
        .agg(F.count(F.lit(1)).alias("_lines"))
        .checkpoint()
    )
    day = ["category", "_day"]
    in_day, days = Window.partitionBy(*day).orderBy("_time"), Window.partitionBy("category").orderBy("_day")
    times = alerts.select("category", "_time", (time - time % 86_400).alias("_day")).distinct()
    edges = times.groupBy(*day).agg(F.max("_time").alias("_last")).select(*day, F.lag("_last").over(days).alias("_before"))
    gap = time - F.coalesce(F.lag("_time").over(in_day), F.col("_before"))
    marked = times.join(edges, day).withColumn("_start", F.when(F.coalesce(gap > gap_s, F.lit(True)), time))
    earlier = days.rowsBetween(Window.unboundedPreceding, -1)
    opened = marked.groupBy(*day).agg(F.max("_start").alias("_opened"))
    opened = opened.select(*day, F.last("_opened", ignorenulls=True).over(earlier).alias("_open"))
    start = F.coalesce(F.last("_start", ignorenulls=True).over(in_day), F.col("_open"))
    placed = marked.join(opened, day).select("category", "_time", start.alias("start_epoch"))
    return alerts.join(placed, ["category", "_time"]).groupBy("category", "start_epoch").agg(
        F.max("_time").alias("end_epoch"), F.sum("_lines").alias("line_count"), F.countDistinct("_host").alias("host_count")
    )


def alert_precursors(raw: DataFrame, within_s: int = 3600) -> DataFrame:
    """Per alert category and component: alerts with error lines of it shortly before, and after, on their host.

    Time is cut into spans of ``within_s`` seconds. An alert needs only the first
    and last error of its own span and of the two beside it, so a burst of errors
    is one row per span and no alert meets single lines. Lines without a time of
    1 to 18 digits, and alerts without a host, are left out.
    """
    category = alert_category("value")
    time = F.coalesce("epoch", token_at("value", 1))
    events = (
        parse_frame(raw, "value", keep=["value"])
        .filter(category.isNotNull() | is_error())
        .select(category.alias("category"), "component", F.coalesce("host", token_at("value", 3)).alias("_host"), time.alias("_time"))
        .filter(F.col("_host").isNotNull() & F.col("_time").rlike(r"^[0-9]{1,18}\z"))
        .groupBy("category", "component", "_host", F.col("_time").cast("long").alias("_time"))
        .agg(F.count(F.lit(1)).alias("_lines"))
        .withColumn("_span", F.col("_time") - F.col("_time") % within_s)
        .checkpoint()
    )
    alerts = events.filter(F.col("category").isNotNull()).drop("component")
    spans = (
        events.filter(F.col("category").isNull())
        .groupBy("_host", "component", "_span")
        .agg(F.min("_time").alias("_first"), F.max("_time").alias("_last"))
    )
    shift = F.col("_shift")
    around = (
        spans.withColumn("_shift", F.explode(F.array(*[F.lit(k * within_s) for k in (-1, 0, 1)])))
        .groupBy("_host", "component", (F.col("_span") + shift).alias("_span"))
        .agg(
            F.max(F.when(shift > 0, F.col("_last"))).alias("_last_earlier"),
            F.min(F.when(shift == 0, F.col("_first"))).alias("_first"),
            F.max(F.when(shift == 0, F.col("_last"))).alias("_last"),
            F.min(F.when(shift < 0, F.col("_first"))).alias("_first_later"),
        )
    )
    at = F.col("_time")
    before = (F.col("_first") < at) | (F.col("_last_earlier") >= at - within_s)
    after = (F.col("_last") > at) | (F.col("_first_later") <= at + within_s)
    counts = (
        alerts.join(around, ["_host", "_span"])
        .groupBy("category", "component")
        .agg(
            F.coalesce(F.sum(F.when(before, F.col("_lines"))), F.lit(0)).alias("before_count"),
            F.coalesce(F.sum(F.when(after, F.col("_lines"))), F.lit(0)).alias("after_count"),
        )
        .filter("before_count > 0 or after_count > 0")
    )
    totals = alerts.groupBy("category").agg(F.sum("_lines").alias("alert_count"))
    return counts.join(totals, "category").select("category", "component", "alert_count", "before_count", "after_count")


def duplicate_lines(raw: DataFrame) -> DataFrame:
    """Distinct raw lines occurring at least twice, with their number of occurrences."""
    return (
        raw.groupBy("value")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") >= 2)
    )


def log_table_profile(logs: DataFrame) -> DataFrame:
    """Per column: rows, NULL rows and distinct non-NULL values (text compared exactly).

    One small aggregate per column, unioned: each reads only its own column
    from the columnar files, and its exact distinct count is planned as a
    group-by on the column's values (partially aggregated before the shuffle)
    followed by a count, so no row is ever expanded eleven-fold.
    """
    per_column = [
        logs.agg(
            F.lit(c).alias("column_name"),
            F.count(F.lit(1)).alias("row_count"),
            (F.count(F.lit(1)) - F.count(c)).alias("null_count"),
            F.countDistinct(F.col(c).cast("string")).alias("distinct_count"),
        )
        for c in LOG_COLUMNS
    ]
    profile = per_column[0]
    for part in per_column[1:]:
        profile = profile.unionByName(part)
    return profile


def date_field_mismatches(logs: DataFrame) -> DataFrame:
    """Rows whose collector date disagrees with the node's month name or day of month.

    Comparisons follow SQL: a NULL month name alone neither matches nor
    mismatches, just as rows without a day of month are not considered.
    """
    month_num = F.substring("log_date", 6, 2).cast("int")
    expected_month = F.get(F.array(*[F.lit(m) for m in MONTHS]), month_num - 1)
    expected_day = F.substring("log_date", 9, 2).cast("int")
    return (
        logs.filter(is_valid_row() & F.col("day_of_month").isNotNull())
        .filter(is_valid_date("log_date"))
        .filter((F.col("month_name") != expected_month) | (F.col("day_of_month") != expected_day))
        .groupBy("log_date", "month_name", "day_of_month")
        .agg(F.count(F.lit(1)).alias("line_count"))
    )


def clock_offsets_by_host(logs: DataFrame) -> DataFrame:
    """Per host, each distinct offset (epoch minus naive local date-time) and its lines.

    A steady offset is the time zone; other offsets expose skewed node clocks.
    """
    epoch = epoch_seconds()
    naive = naive_epoch_seconds("log_date", "log_time")
    return (
        logs.filter(is_valid_row())
        .select("host", (epoch - naive).alias("offset_s"))
        .filter(F.col("offset_s").isNotNull())
        .groupBy("host", "offset_s")
        .agg(F.count(F.lit(1)).alias("line_count"))
    )


def feed_redeliveries(feed: DataFrame) -> DataFrame:
    """Feed values carried by two or more messages, with first and last arrival."""
    return (
        feed.groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("arrived_at").alias("first_arrived_at"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
        .filter(F.col("deliveries") >= 2)
    )


# --- reference SQL (DuckDB), restating each analysis for tests -----------------

_CLOCK_RE = "^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"
_DATE_RE = "^[0-9]{4}\\.[0-9]{2}\\.[0-9]{2}$"

REJECTED_LINES_SQL = f"{SQL_PARSED_LINES} SELECT value FROM parsed WHERE label IS NULL"

PARSE_QUALITY_SUMMARY_SQL = f"""{SQL_PARSED_LINES}
SELECT count(*) AS total_lines,
       count(*) FILTER (WHERE label IS NOT NULL) AS accepted_lines,
       count(*) FILTER (WHERE label IS NULL) AS rejected_lines,
       count(*) FILTER (WHERE label IS NULL AND regexp_matches(value, '^[A-Z][A-Z0-9_]*{SQL_WS}')) AS alert_lines,
       count(*) FILTER (WHERE label IS NOT NULL AND pid IS NULL) AS null_pid_lines,
       count(*) FILTER (WHERE label IS NOT NULL AND day_of_month IS NULL) AS null_day_lines,
       count(*) FILTER (WHERE label IS NOT NULL AND NOT coalesce(regexp_matches(log_time, '{_CLOCK_RE}'), false))
         AS null_hour_lines
FROM parsed
"""

ALERT_COUNTS_BY_CATEGORY_SQL = f"""
WITH a AS (
  SELECT regexp_extract(value, '^([A-Z][A-Z0-9_]*){SQL_WS}', 1) AS category,
         NULLIF(string_split_regex(value, '{SQL_WS}+')[4], '') AS host
  FROM syslog_lines
)
SELECT category, count(*) AS line_count, count(DISTINCT host) AS host_count
FROM a WHERE category <> '' GROUP BY category
"""

ALERT_PRECURSORS_SQL = f"""{SQL_PARSED_LINES}, a AS (
  SELECT row_number() OVER () AS id, category, host, CAST(t AS BIGINT) AS t FROM (
    SELECT regexp_extract(value, '^([A-Z][A-Z0-9_]*){SQL_WS}', 1) AS category,
           string_split_regex(value, '{SQL_WS}+')[2] AS t, string_split_regex(value, '{SQL_WS}+')[4] AS host
    FROM syslog_lines
  ) WHERE category <> '' AND host <> '' AND regexp_matches(t, '^[0-9]{{1,18}}$')
), e AS (
  SELECT DISTINCT host, component, CAST(epoch AS BIGINT) AS t FROM parsed
  WHERE label IS NOT NULL AND {SQL_IS_ERROR} AND regexp_matches(epoch, '^[0-9]{{1,18}}$')
), near AS (
  SELECT a.id, a.category, e.component, bool_or(e.t < a.t) AS earlier, bool_or(e.t > a.t) AS later
  FROM a JOIN e ON a.host = e.host AND e.t BETWEEN a.t - 3600 AND a.t + 3600 AND e.t <> a.t GROUP BY ALL
), totals AS (SELECT category, count(*) AS alert_count FROM a GROUP BY category)
SELECT category, component, alert_count, count(*) FILTER (WHERE earlier) AS before_count, count(*) FILTER (WHERE later) AS after_count
FROM near JOIN totals USING (category) GROUP BY ALL
"""

DUPLICATE_LINES_SQL = """
SELECT value, count(*) AS occurrences FROM syslog_lines GROUP BY value HAVING count(*) >= 2
"""

LOG_TABLE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS row_count, count(*) - count({c}) AS null_count, "
    f"count(DISTINCT CAST({c} AS VARCHAR)) AS distinct_count FROM node_logs"
    for c in SQL_LOG_COLUMNS.split(", ")
)

DATE_FIELD_MISMATCHES_SQL = f"""
WITH t AS (
  SELECT log_date, month_name, day_of_month,
         TRY_STRPTIME(log_date, '%Y.%m.%d') AS d
  FROM node_logs
  WHERE label IS NOT NULL AND day_of_month IS NOT NULL AND regexp_matches(log_date, '{_DATE_RE}')
)
SELECT log_date, month_name, day_of_month, count(*) AS line_count FROM t
WHERE d IS NOT NULL
  AND (month_name <> strftime(d, '%b') OR day_of_month <> day(d))
GROUP BY ALL
"""

CLOCK_OFFSETS_BY_HOST_SQL = f"""
WITH t AS (
  SELECT host,
         CASE WHEN regexp_matches(epoch, '^[0-9]+$') THEN TRY_CAST(epoch AS BIGINT) END AS e,
         CASE WHEN regexp_matches(log_date, '{_DATE_RE}') AND regexp_matches(log_time, '{_CLOCK_RE}')
              THEN TRY_STRPTIME(log_date || ' ' || log_time, '%Y.%m.%d %H:%M:%S') END AS ts
  FROM node_logs WHERE label IS NOT NULL
)
SELECT host, e - date_diff('second', TIMESTAMP '1970-01-01 00:00:00', ts) AS offset_s, count(*) AS line_count
FROM t WHERE e IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
"""

FEED_REDELIVERIES_SQL = """
SELECT value, count(*) AS deliveries, min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at
FROM syslog_feed GROUP BY value HAVING count(*) >= 2
"""
