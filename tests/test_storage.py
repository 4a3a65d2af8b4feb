"""Conversion, validated reads, date layout and the idempotent feed merge.

The log lines and feed messages here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logscope.schema import FEED_SCHEMA, LOG_COLUMNS
from logscope.sources.feed import merge_feed_into_logs
from logscope.sources.logs import LogTableSchemaError, convert_logs, logs_in_date_range, read_logs, write_logs
from tests.conftest import raw_df

GOOD = "- 1768201426 2026.01.12 n1 Jan 12 00:03:46 n1/n1 sshd[5]: error: key exchange aborted"
DAY2 = "- 1768287826 2026.01.13 n1 Jan 13 00:03:46 n1/n1 kernel: link up"


def test_convert_keeps_one_row_per_line(spark, tmp_dir):
    out = f"{tmp_dir}/logs"
    assert convert_logs(raw_df(spark, [GOOD, "junk", "", GOOD]), out)
    table = read_logs(spark, out)
    assert table.columns == LOG_COLUMNS
    assert table.count() == 4
    assert table.filter(F.col("label").isNull()).count() == 2


def test_empty_input_leaves_output_untouched(spark, tmp_dir):
    out = f"{tmp_dir}/logs"
    convert_logs(raw_df(spark, [GOOD]), out)
    assert not convert_logs(raw_df(spark, []), out)
    assert read_logs(spark, out).count() == 1


def test_convert_replaces_earlier_output(spark, tmp_dir):
    out = f"{tmp_dir}/logs"
    convert_logs(raw_df(spark, [GOOD, GOOD]), out)
    convert_logs(raw_df(spark, [DAY2]), out)
    assert [r.log_date for r in read_logs(spark, out).collect()] == ["2026.01.13"]


def test_missing_input_fails(spark, tmp_dir):
    with pytest.raises(Exception):
        convert_logs(spark.read.text(f"{tmp_dir}/does-not-exist"), f"{tmp_dir}/out")


def test_date_layout_prunes_partitions(spark, tmp_dir):
    out = f"{tmp_dir}/by_date"
    convert_logs(raw_df(spark, [GOOD, DAY2, "junk"]), out, by_date=True)
    back = read_logs(spark, out)
    assert back.columns == LOG_COLUMNS
    assert back.count() == 3 and back.filter(F.col("log_date").isNull()).count() == 1
    ranged = logs_in_date_range(spark, out, "2026.01.13", "2026.01.20")
    assert [r.log_date for r in ranged.collect()] == ["2026.01.13"]
    plan = ranged._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(log_date" in plan


def test_read_rejects_mismatched_files(spark, tmp_dir):
    good = f"{tmp_dir}/good"
    write_logs(spark.createDataFrame([], "label string").select(*[F.lit(None).cast("string").alias(c) for c in LOG_COLUMNS]).select(*LOG_COLUMNS), good)
    missing = f"{tmp_dir}/missing"
    spark.range(3).select(F.lit("-").alias("label")).write.parquet(missing)
    with pytest.raises(LogTableSchemaError, match="missing column"):
        read_logs(spark, missing)
    mistyped = f"{tmp_dir}/mistyped"
    spark.range(3).select(
        *[(F.col("id") if c == "pid" else F.lit("x")).alias(c) for c in LOG_COLUMNS]
    ).write.parquet(mistyped)
    with pytest.raises(LogTableSchemaError, match="pid is bigint"):
        read_logs(spark, mistyped)


def test_merge_is_idempotent(spark, tmp_dir):
    table = f"{tmp_dir}/table"
    convert_logs(raw_df(spark, [GOOD]), table)
    t0 = dt.datetime(2026, 1, 12, 8, 0, 0)
    feed = spark.createDataFrame(
        [(1, 0, t0, DAY2), (2, 0, t0, DAY2), (3, 1, t0, "junk")], FEED_SCHEMA
    )
    assert merge_feed_into_logs(spark, feed, table) == 3
    assert merge_feed_into_logs(spark, feed, table) == 0
    overlap = spark.createDataFrame([(3, 1, t0, "junk"), (4, 1, t0, GOOD)], FEED_SCHEMA)
    assert merge_feed_into_logs(spark, overlap, table) == 1
    assert merge_feed_into_logs(spark, feed.limit(0), table) == 0
    merged = read_logs(spark, table)
    assert merged.count() == 5
    assert merged.filter(F.col("label").isNull()).count() == 1


def test_convert_from_text_files(spark, tmp_dir):
    from logscope.sources.raw import read_raw

    src = f"{tmp_dir}/raw"
    import os

    os.makedirs(src)
    with open(f"{src}/part-1.log", "w", encoding="utf-8") as fh:
        fh.write(GOOD + "\n" + "HW_ECC " + GOOD[2:] + "\n\n" + DAY2 + "\r\n")
    out = f"{tmp_dir}/logs"
    assert convert_logs(read_raw(spark, src), out)
    table = read_logs(spark, out)
    assert table.count() == 4
    parsed = sorted((r.log_date, r.component) for r in table.filter(F.col("label").isNotNull()).collect())
    assert parsed == [("2026.01.12", "sshd"), ("2026.01.13", "kernel")]


def test_a_file_without_a_column_is_found_among_others(spark, sf001, tmp_dir):
    import pytest

    from logscope.sources.logs import LogTableSchemaError, read_logs

    logs = read_logs(spark, f"{sf001}/node_logs.parquet")
    logs.limit(5).write.parquet(f"{tmp_dir}/t")
    assert read_logs(spark, f"{tmp_dir}/t").count() == 5
    logs.limit(5).drop("pid").write.mode("append").parquet(f"{tmp_dir}/t")
    with pytest.raises(LogTableSchemaError, match="missing column pid"):
        read_logs(spark, f"{tmp_dir}/t")


def test_date_range_reads_dated_folders_in_place(spark, sf001, tmp_dir):
    from logscope import jobs
    from logscope.sources.logs import laid_out_by_date, read_logs, write_logs

    write_logs(read_logs(spark, f"{sf001}/node_logs.parquet"), f"{tmp_dir}/node_logs.parquet", by_date=True)
    assert laid_out_by_date(spark, f"{tmp_dir}/node_logs.parquet") == f"{tmp_dir}/node_logs.parquet"
    copy = laid_out_by_date(spark, f"{sf001}/node_logs.parquet")
    assert copy == laid_out_by_date(spark, f"{sf001}/node_logs.parquet")
    own = jobs.logs_in_date_range(spark, tmp_dir)
    assert "PartitionFilters: [isnotnull(log_date" in own._jdf.queryExecution().executedPlan().toString()
    assert own.count() == jobs.logs_in_date_range(spark, sf001).count() > 0


def test_converting_no_lines_gives_an_empty_table(spark, tmp_dir):
    from logscope import jobs
    from logscope.schema import RAW_SCHEMA

    spark.createDataFrame([], RAW_SCHEMA).write.parquet(f"{tmp_dir}/syslog_lines.parquet")
    assert jobs.convert_logs(spark, tmp_dir).count() == jobs.convert_logs_by_date(spark, tmp_dir).count() == 0


def _save(rows, path):
    """Write log rows as one file under a name of our own, as other tools store a table."""
    import pandas as pd
    import pyarrow as pa
    import pyarrow.parquet as pq

    kinds = {"pid": pa.int32(), "day_of_month": pa.int32()}
    schema = pa.schema([(c, kinds.get(c, pa.string())) for c in LOG_COLUMNS])
    pq.write_table(pa.Table.from_pandas(pd.DataFrame(rows, columns=LOG_COLUMNS), schema, preserve_index=False), path)


def test_a_table_replaced_under_the_same_file_name_is_read_anew(spark, tmp_dir):
    from logscope import jobs

    path = f"{tmp_dir}/node_logs.parquet"
    row = {"label": "-", "log_date": "2026.01.11", "host": "a"}
    _save([row] * 3, path)
    assert jobs.logs_in_date_range(spark, tmp_dir).count() == 3
    _save([row | {"host": "b"}], path)
    assert [r.host for r in jobs.logs_in_date_range(spark, tmp_dir).collect()] == ["b"]
    _save([], path)
    assert jobs.logs_in_date_range(spark, tmp_dir).count() == 0
    spark.range(1).toPandas().to_parquet(path)
    with pytest.raises(LogTableSchemaError, match="missing column pid"):
        jobs.read_log_table(spark, tmp_dir)


def test_one_job_checks_all_files(spark, tmp_dir):
    from logscope.sources.logs import check_log_schema

    path = f"{tmp_dir}/many"
    empty = [F.lit(None).cast("int" if c in ("pid", "day_of_month") else "string").alias(c) for c in LOG_COLUMNS]
    spark.range(300).repartition(300).select(*empty).write.parquet(path)
    spark.sparkContext.setJobGroup("footers", "")
    check_log_schema(spark, path)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    # Listing the files, their version in two steps, and the footers; nothing per file.
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("footers")) <= 6
    spark.range(0, 1, 1, 1).select(*[c for c, name in zip(empty, LOG_COLUMNS) if name != "pid"]).write.mode("append").parquet(path)
    with pytest.raises(LogTableSchemaError, match="^[^;]*missing column pid$"):
        read_logs(spark, path)
