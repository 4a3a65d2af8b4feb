"""A log table kept up to date by repeated loads of the feed.

A store is a folder with three tables: ``logs`` (the log table, one folder per
``log_date``), ``quarantine`` (messages that did not parse) and ``summary``
(lines per date and node). Every step of a load first looks at what is stored,
so a load that is repeated, or resumed after a failure, adds nothing twice.
Loads of one store must not run at the same time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logscope.functions.parse import parse_frame
from logscope.functions.predicates import is_error, is_valid_row
from logscope.plans.sql_fragments import SQL_IS_ERROR, SQL_LOG_COLUMNS, sql_parsed
from logscope.schema import LOG_COLUMNS, LOG_SCHEMA
from logscope.sources.logs import write_logs

#: Rows that came from the feed carry a digest of their line next to the log columns.
STORED_SCHEMA = T.StructType(list(LOG_SCHEMA.fields)).add("line_digest", "string")
QUARANTINE_SCHEMA = T.StructType().add("msg_id", "long").add("value", "string")
SUMMARY_SCHEMA = (
    T.StructType()
    .add("log_date", "string")
    .add("location", "string")
    .add("total_logs", "long")
    .add("feed_logs", "long")
    .add("error_count", "long")
)


def create_store(logs: DataFrame, folder: str) -> None:
    """Start a store at ``folder`` from an existing log table; fails if one is there already."""
    logs.sparkSession.createDataFrame([], QUARANTINE_SCHEMA).write.parquet(f"{folder}/quarantine")
    write_logs(logs, f"{folder}/logs", by_date=True)
    _summarise(_stored(logs.sparkSession, folder), folder)


def load_feed(feed: DataFrame, folder: str) -> None:
    """Load ``feed(msg_id, value)`` into the store at ``folder``.

    Accepted lines join the log table unless the same line came from the feed
    before; every rejected message goes to quarantine. Equal lines have equal
    dates, so only the folders of the feed's own dates are read, and only their
    summary is brought up to date.
    """
    spark = feed.sparkSession
    lines = parse_frame(feed, "value", keep=["msg_id", "value"]).checkpoint()
    _quarantine(lines.filter(~is_valid_row()).select("msg_id", "value"), folder)
    accepted = lines.filter(is_valid_row()).withColumn("line_digest", F.sha2("value", 256))
    # At most one entry per date folder of the log table.
    dates = [r["log_date"] for r in accepted.select("log_date").distinct().collect()]
    if not dates:
        return
    touched = _stored(spark, folder).filter(F.col("log_date").isin(dates))
    known = touched.filter(F.col("line_digest").isNotNull()).select("log_date", "line_digest")
    fresh = accepted.dropDuplicates(["log_date", "line_digest"]).join(known, ["log_date", "line_digest"], "left_anti")
    fresh.select(*LOG_COLUMNS, "line_digest").hint("rebalance", "log_date").write.mode("append").partitionBy("log_date").parquet(
        f"{folder}/logs"
    )
    _summarise(_stored(spark, folder).filter(F.col("log_date").isin(dates)), folder)


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that did not parse, by ``msg_id``."""
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{folder}/quarantine")


def read_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per date and node: all lines, those that came from the feed, and error lines."""
    return spark.read.schema(SUMMARY_SCHEMA).parquet(f"{folder}/summary").select(*SUMMARY_SCHEMA.fieldNames())


def _stored(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(STORED_SCHEMA).parquet(f"{folder}/logs")


def _quarantine(rejected: DataFrame, folder: str) -> None:
    """Add the messages that are not there yet, reading only the range of their ids."""
    first, last = rejected.agg(F.min("msg_id"), F.max("msg_id")).first()
    known = read_quarantine(rejected.sparkSession, folder).filter(F.col("msg_id").between(first, last)).select("msg_id")
    rejected.join(known, "msg_id", "left_anti").write.mode("append").parquet(f"{folder}/quarantine")


def _summarise(logs: DataFrame, folder: str) -> None:
    """Replace the summary of the dates in ``logs``."""
    summary = (
        logs.filter(is_valid_row())
        .groupBy("log_date", "location")
        .agg(
            F.count(F.lit(1)).alias("total_logs"),
            F.count("line_digest").alias("feed_logs"),
            F.count_if(is_error()).alias("error_count"),
        )
    )
    writer = summary.hint("rebalance", "log_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("log_date").parquet(f"{folder}/summary")


#: The summary after all of ``syslog_feed`` was loaded into a store of ``node_logs``.
NIGHTLY_LOG_LOAD_SQL = f"""{sql_parsed("syslog_feed", "value")}, loaded AS (
  SELECT log_date, location, content, 0 AS fed FROM node_logs WHERE label IS NOT NULL
  UNION ALL
  SELECT log_date, location, content, 1 FROM (SELECT DISTINCT value, {SQL_LOG_COLUMNS} FROM parsed WHERE label IS NOT NULL)
)
SELECT log_date, location, count(*) AS total_logs, CAST(sum(fed) AS BIGINT) AS feed_logs,
       count(*) FILTER (WHERE {SQL_IS_ERROR}) AS error_count
FROM loaded GROUP BY log_date, location
"""
