"""Streaming sources of feed messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logscope.schema import FEED_SCHEMA


def feed_stream(
    spark: SparkSession, path: str, pattern: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Feed messages as a stream of the Parquet files at ``path``, one file or a folder they arrive in.

    ``pattern`` restricts the files taken (a glob on file names);
    ``max_files_per_trigger`` bounds the size of a micro-batch. Files already
    processed are recorded in the query's checkpoint and never read twice.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # As a pattern: Spark takes a plain path for a folder, and the feed may be one file.
    path = path.rstrip("/")
    return reader.parquet(f"{path[:-1]}[{path[-1]}]" if path[-1].isalnum() else path)
