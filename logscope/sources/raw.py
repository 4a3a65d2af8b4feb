"""Raw log sources: plain text files or a Parquet table of lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logscope.schema import RAW_SCHEMA


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """Read text files, one row per line, in a single ``value`` column.

    Splits follow ``spark.sql.files.maxPartitionBytes``; uncompressed or
    splittable-compressed text is read in parallel chunks.
    """
    return spark.read.text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw lines already stored as Parquet with a ``value`` string column."""
    return spark.read.schema(RAW_SCHEMA).parquet(path)
