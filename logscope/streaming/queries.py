"""Streaming queries over the feed: conversion, running counts, late lines, sessions.

The running counts reuse the batch analyses unchanged: parsing and the
hour/component/node aggregates are the same DataFrame functions applied to a
streaming DataFrame, so batch and stream results agree by construction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from logscope.functions.clock import LAST_EPOCH, epoch_seconds
from logscope.functions.parse import alert_category
from logscope.functions.predicates import is_valid_row
from logscope.plans import failures, hourly, nodes
from logscope.plans.sql_fragments import SQL_HOUR, SQL_IS_ERROR, SQL_LOG_COLUMNS, SQL_WS, sql_parsed
from logscope.sources.feed import parse_feed
from logscope.schema import LOG_SCHEMA
from logscope.streaming.sinks import changelog_sink, read_latest

CATCH_UP = {"availableNow": True}
#: Key and columns of the running session counts.
SESSION_TIME_KEY = ["log_time"]
SESSION_TIME_SCHEMA = T.StructType([LOG_SCHEMA[c] for c in SESSION_TIME_KEY]).add("opens", "long").add("closes", "long")


def _event_time(parsed: DataFrame) -> DataFrame:
    """Accepted rows whose epoch a timestamp can hold, with ``event_time`` as a UTC instant."""
    return (
        parsed.filter(is_valid_row())
        .withColumn("_epoch", epoch_seconds())
        .filter(F.col("_epoch") <= LAST_EPOCH)
        .withColumn("event_time", F.timestamp_seconds("_epoch"))
    )


# --- definitions (streaming DataFrame in, streaming DataFrame out) ------------


def converted(feed: DataFrame) -> DataFrame:
    """Each message as msg_id, arrived_at and the eleven parsed log columns."""
    return parse_feed(feed)


def log_count_by_hour_updates(feed: DataFrame) -> DataFrame:
    return hourly.hour_counts(parse_feed(feed))


def failures_by_component_updates(feed: DataFrame) -> DataFrame:
    return failures.failure_count_by_component(parse_feed(feed))


def node_stats_updates(feed: DataFrame) -> DataFrame:
    return nodes.node_stats(parse_feed(feed))


def alert_count_updates(feed: DataFrame) -> DataFrame:
    """Alert lines per category; every delivery counts."""
    return (
        feed.select(alert_category("value").alias("category"))
        .filter(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("line_count"))
    )


def event_time_count_updates(feed: DataFrame, watermark: str | None = None) -> DataFrame:
    """Lines per node in aligned one-hour event-time windows.

    Without a watermark every window stays open, so lines are counted however
    late they arrive; a watermark (e.g. ``"30 days"``) bounds the state by
    dropping lines later than that.
    """
    timed = _event_time(parse_feed(feed))
    if watermark:
        timed = timed.withWatermark("event_time", watermark)
    return (
        timed.groupBy(F.window("event_time", "1 hour").alias("w"), "location")
        .agg(F.count(F.lit(1)).alias("line_count"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "location",
            "line_count",
        )
    )


def late_lines(feed: DataFrame, max_delay_s: int = 3600) -> DataFrame:
    """Messages that arrived more than ``max_delay_s`` after the time they carry."""
    delay_us = F.unix_micros("arrived_at") - F.col("_epoch") * 1_000_000
    return (
        _event_time(parse_feed(feed))
        .filter(delay_us > max_delay_s * 1_000_000)
        .select(
            "msg_id",
            "location",
            "event_time",
            "arrived_at",
            F.floor(delay_us / 1_000_000).cast("long").alias("delay_s"),
        )
    )


# --- starting queries -------------------------------------------------------------


def start_files(df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append a stream to Parquet files at ``path`` (exactly once through the sink's log)."""
    return (
        df.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**(trigger or CATCH_UP))
        .start()
    )


def start_changelog(df: DataFrame, keys: Sequence[str], path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Run a streaming aggregate with one row per ``keys`` in update mode into a changelog table at ``path``."""
    return (
        df.writeStream.outputMode("update")
        .foreachBatch(changelog_sink(path, keys))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or CATCH_UP))
        .start()
    )


# --- reference SQL (DuckDB) for the final result over the whole feed -------------

_FEED = sql_parsed("syslog_feed", "msg_id, arrived_at, value")
_TIMED = f"""{_FEED}, timed AS (
  SELECT *, CASE WHEN regexp_matches(epoch, '^[0-9]+$') THEN TRY_CAST(epoch AS BIGINT) END AS e
  FROM parsed WHERE label IS NOT NULL
)
"""

STREAM_CONVERT_LOGS_SQL = f"{_FEED} SELECT msg_id, arrived_at, {SQL_LOG_COLUMNS} FROM parsed"

STREAM_LOG_COUNT_BY_HOUR_SQL = f"""{_FEED}
SELECT {SQL_HOUR} AS hour_of_day, count(*) AS activity_count FROM parsed WHERE label IS NOT NULL GROUP BY ALL
"""

STREAM_FAILURES_BY_COMPONENT_SQL = f"""{_FEED}
SELECT component, count(*) AS failure_count FROM parsed
WHERE label IS NOT NULL AND content LIKE '%failed%' GROUP BY component
"""

STREAM_ALERT_COUNTS_SQL = f"""
SELECT regexp_extract(value, '^([A-Z][A-Z0-9_]*){SQL_WS}', 1) AS category, count(*) AS line_count
FROM syslog_feed WHERE category <> '' GROUP BY category
"""

STREAM_EVENT_TIME_COUNTS_SQL = f"""{_TIMED}
SELECT to_timestamp((e // 3600) * 3600) AS window_start, to_timestamp((e // 3600) * 3600 + 3600) AS window_end,
       location, count(*) AS line_count
FROM timed WHERE e IS NOT NULL GROUP BY ALL
"""

STREAM_LATE_LINES_SQL = f"""{_TIMED}
SELECT msg_id, location, to_timestamp(e) AS event_time, arrived_at,
       (epoch_us(arrived_at) - e * 1000000) // 1000000 AS delay_s
FROM timed WHERE e IS NOT NULL AND epoch_us(arrived_at) - e * 1000000 > 3600000000
"""

STREAM_NOISY_NODES_SQL = f"""{_FEED}, stats AS (
  SELECT location, count(*) AS total_logs,
         count(*) FILTER (WHERE {SQL_IS_ERROR}) AS error_count,
         count(*) FILTER (WHERE coalesce(component LIKE '%cron%', false)) AS cron_jobs
  FROM parsed WHERE label IS NOT NULL GROUP BY location
), kept AS (SELECT * FROM stats WHERE total_logs > 300)
SELECT * FROM kept WHERE total_logs > (SELECT quantile_cont(total_logs, 0.95) FROM kept)
ORDER BY total_logs DESC, location COLLATE "C" LIMIT 10
"""
