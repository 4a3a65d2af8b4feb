"""The message feed: raw log lines delivered with an id, a shard and an arrival time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.functions.parse import parse_frame
from logscope.schema import FEED_SCHEMA, LOG_COLUMNS, MERGED_SCHEMA


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read feed messages stored as Parquet (msg_id, shard, arrived_at, value)."""
    return spark.read.schema(FEED_SCHEMA).parquet(path)


def parse_feed(feed: DataFrame) -> DataFrame:
    """Feed messages parsed like log lines: msg_id, arrived_at and the eleven log columns."""
    return parse_frame(feed, "value", keep=["msg_id", "arrived_at"])


def merge_feed_into_logs(spark: SparkSession, feed: DataFrame, table: str) -> int:
    """Append feed messages not merged before to the log table at ``table``.

    Merged rows are written with their ``msg_id`` as a twelfth column; rows of
    the original table have none. That column is the record of what was
    merged: messages whose id is already in the table are skipped with an anti
    join, so re-running on the same or an overlapping feed adds nothing, and
    rows and record are committed together by a single append. Readers of the
    eleven log columns (``read_logs``) do not see the extra column.

    Returns the number of rows appended.
    """
    ends = feed.agg(F.min("msg_id").alias("first"), F.max("msg_id").alias("last")).first()
    # Only ids within the feed's own range can match, so the scan skips files and row groups outside it.
    stored_ids = spark.read.schema(MERGED_SCHEMA).parquet(table).select("msg_id")
    merged_ids = stored_ids.filter(F.col("msg_id").between(ends["first"], ends["last"]))
    fresh = feed.join(merged_ids, "msg_id", "left_anti")
    rows = parse_frame(fresh, "value", keep=["msg_id"]).select(*LOG_COLUMNS, "msg_id")
    # Materialise the new rows once: they are counted and written from the same files.
    staged = rows.checkpoint(eager=True)
    n = staged.count()
    if n:
        staged.write.mode("append").parquet(table)
    return n
