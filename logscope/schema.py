"""Schemas of the tables logscope reads and writes."""

from __future__ import annotations

from pyspark.sql import types as T

#: Columns of the log table, in stored order.
LOG_COLUMNS = [
    "label",
    "epoch",
    "log_date",
    "host",
    "month_name",
    "day_of_month",
    "log_time",
    "location",
    "component",
    "pid",
    "content",
]

_INT_COLUMNS = {"day_of_month", "pid"}

#: The log table: every column nullable; a line that failed to parse is all NULL.
LOG_SCHEMA = T.StructType(
    [
        T.StructField(name, T.IntegerType() if name in _INT_COLUMNS else T.StringType(), True)
        for name in LOG_COLUMNS
    ]
)

#: Raw log text, one line per row.
RAW_SCHEMA = T.StructType([T.StructField("value", T.StringType(), True)])

#: Raw lines delivered by the message feed.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType(), True),
        T.StructField("shard", T.IntegerType(), True),
        T.StructField("arrived_at", T.TimestampType(), True),
        T.StructField("value", T.StringType(), True),
    ]
)

#: Rows merged from the feed carry their message id next to the log columns.
MERGED_SCHEMA = T.StructType(list(LOG_SCHEMA.fields) + [T.StructField("msg_id", T.LongType(), True)])
