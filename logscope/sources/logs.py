"""The typed log table: conversion from raw lines, validated reads and writes."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_type

from logscope.functions.parse import parse_frame
from logscope.paths import shared_dir
from logscope.plans.sql_fragments import SQL_LOG_COLUMNS, SQL_PARSED_LINES
from logscope.schema import LOG_COLUMNS, LOG_SCHEMA


class LogTableSchemaError(ValueError):
    """A stored log table lacks a column or stores one with another type."""


def parse_logs(raw: DataFrame, value: str = "value") -> DataFrame:
    """Parse a DataFrame of raw lines into the eleven log columns, one row per line.

    Rejected lines become all-NULL rows. Other columns of ``raw`` are dropped.
    """
    return parse_frame(raw, value)


def write_logs(df: DataFrame, path: str, by_date: bool = False) -> None:
    """Write the log table as Parquet, replacing earlier output at ``path``.

    With ``by_date`` the table is laid out in one folder per ``log_date``
    (rejected lines land in the NULL-date folder) so date ranges are read alone.
    Rows are spread with a rebalance on ``log_date``: adaptive execution splits
    a very busy day over several tasks instead of sending it to one.
    """
    writer_df = df.select(*LOG_COLUMNS)
    if by_date:
        (
            writer_df.hint("rebalance", "log_date")
            .write.mode("overwrite")
            .partitionBy("log_date")
            .parquet(path)
        )
    else:
        writer_df.write.mode("overwrite").parquet(path)


def convert_logs(raw: DataFrame, path: str, by_date: bool = False) -> bool:
    """Parse raw lines and write them as the log table at ``path``.

    Returns False, leaving existing output untouched, when the input has no
    lines; otherwise writes (replacing earlier output) and returns True. Read
    and write errors propagate.
    """
    if raw.isEmpty():
        return False
    write_logs(parse_logs(raw), path, by_date=by_date)
    return True


#: The version of each table whose files were all found right.
_checked: dict[str, str] = {}


def _stored_files(spark: SparkSession, path: str) -> DataFrame:
    """Name, length and modification time of every data file under ``path``, listed by one Spark job."""
    session = spark.newSession()
    # No file is opened, so their sizes should not decide the number of tasks.
    session.conf.set("spark.sql.files.maxPartitionBytes", str(2**62))
    files = session.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("path", "length", "modificationTime")


def table_version(spark: SparkSession, path: str) -> str:
    """A text that changes whenever a file of the table at ``path`` is added, removed or replaced."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    status = place.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(place)
    if status.isFile():
        facts = [status.getPath().toString(), status.getLen(), status.getModificationTime()]
    else:
        # Two checksums over all files, as one of 64 bits may coincide.
        one = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        two = F.bit_xor(F.xxhash64("modificationTime", "length", "path"))
        facts = [path, *_stored_files(spark, path).agg(F.count("*"), one, two).first()]
    return hashlib.sha256("\n".join(map(str, facts)).encode()).hexdigest()[:32]


def _problems(file: str, found: dict[str, T.DataType]) -> list[str]:
    """What the columns ``found`` in a file lack or have otherwise; ``log_date`` may come from the folder name."""
    if "/log_date=" in file:
        found = {"log_date": LOG_SCHEMA["log_date"].dataType} | found
    missing = [f"{file}: missing column {f.name}" for f in LOG_SCHEMA.fields if f.name not in found]
    return missing + [
        f"{file}: column {f.name} is {found[f.name].simpleString()}, expected {f.dataType.simpleString()}"
        for f in LOG_SCHEMA.fields
        if f.name in found and found[f.name] != f.dataType
    ]


def _check_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The problems of each file by its footer alone; NULL for a file that this worker cannot open."""
    for batch in batches:
        rows = []
        for file in batch.column("path").to_pylist():
            try:
                local = file.startswith("file:")
                fs, name = (pafs.LocalFileSystem(), file[5:]) if local else pafs.FileSystem.from_uri(file)
                with fs.open_input_file(name) as opened:
                    schema = pq.ParquetFile(opened).schema.to_arrow_schema()
            except (OSError, pa.ArrowException):
                rows.append((file, None))
                continue
            own = {f.name: from_arrow_type(f.type) for f in schema if f.name in LOG_COLUMNS}
            rows += [(file, problem) for problem in _problems(file, own)]
        yield pa.RecordBatch.from_pydict(
            {"file": pa.array([r[0] for r in rows], pa.string()), "problem": pa.array([r[1] for r in rows], pa.string())}
        )


def check_log_schema(spark: SparkSession, path: str) -> None:
    """Fail when a stored file lacks a log column or stores one with another type.

    Every file is held against the schema by itself, as merged schemas would hide
    a column that only some files lack; extra columns are allowed. One Spark job
    reads all footers; files on storage that only Spark can open are left to the
    driver. A table is checked again when one of its files changes.
    """
    version = table_version(spark, path)
    if _checked.get(path) == version:
        return
    found = _stored_files(spark, path).select("path").mapInArrow(_check_footers, "file string, problem string").collect()
    unopened = [r["file"] for r in found if r["problem"] is None]

    def read_by_spark(file: str) -> list[str]:
        return _problems(file, {f.name: f.dataType for f in spark.read.parquet(file).schema.fields})

    with ThreadPoolExecutor(16) as pool:
        wrong = [r["problem"] for r in found if r["problem"]] + [p for ps in pool.map(read_by_spark, unopened) for p in ps]
    if wrong:
        raise LogTableSchemaError("; ".join(wrong[:20]))
    _checked[path] = version


def read_logs(spark: SparkSession, path: str, validate: bool = True) -> DataFrame:
    """Read the log table with its declared eleven-column schema.

    With ``validate`` the stored schema is checked first and a missing or
    mistyped column raises :class:`LogTableSchemaError`. A table laid out by
    date is read with ``log_date`` as a string partition column, in stored
    column order.
    """
    if validate:
        check_log_schema(spark, path)
    return spark.read.schema(LOG_SCHEMA).parquet(path).select(*LOG_COLUMNS)


def laid_out_by_date(spark: SparkSession, path: str) -> str:
    """Where the log table at ``path`` lies with one folder per ``log_date``.

    That is ``path`` itself if it has such folders. Otherwise the table is laid out
    once under the shared checkpoint folder; later calls find that copy until a
    file of the table is added, removed or replaced, under the same name or not.
    """
    files = spark.read.schema(LOG_SCHEMA).parquet(path).inputFiles()
    if files and all("/log_date=" in f for f in files):
        return path
    copy = f"{shared_dir(spark)}/logscope/by-date-{table_version(spark, path)}"
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{copy}/_SUCCESS")
    if not done.getFileSystem(spark._jsc.hadoopConfiguration()).exists(done):
        write_logs(read_logs(spark, path), copy, by_date=True)
    return copy


def logs_in_date_range(spark: SparkSession, path: str, start: str, end: str) -> DataFrame:
    """Rows of a date-partitioned log table with ``start <= log_date <= end`` (text order).

    ``log_date`` is a partition column here, so the range prunes whole folders
    before any file is opened.
    """
    logs = spark.read.schema(LOG_SCHEMA).parquet(path).select(*LOG_COLUMNS)
    return logs.filter(F.col("log_date").between(start, end))


# --- reference SQL (DuckDB), restating the conversion and reads for tests -------

CONVERT_LOGS_SQL = f"{SQL_PARSED_LINES} SELECT {SQL_LOG_COLUMNS} FROM parsed"

READ_LOG_TABLE_SQL = f"SELECT {SQL_LOG_COLUMNS} FROM node_logs"

DAY_LOGS_SQL = f"SELECT {SQL_LOG_COLUMNS} FROM node_logs WHERE month_name = 'Jan' AND day_of_month = 12"

LOGS_IN_DATE_RANGE_SQL = (
    f"SELECT {SQL_LOG_COLUMNS} FROM node_logs WHERE log_date BETWEEN '2026.01.10' AND '2026.01.12'"
)
