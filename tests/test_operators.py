"""Operators on hand-made frames: hour filling, thresholds, ties.

All rows here are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from logscope.operators import above_quantile, fill_hours, top_k, top_ties
from logscope.schema import LOG_COLUMNS
from logscope.sources.logs import LogTableSchemaError, read_logs


def test_fill_hours_keeps_ties_and_drops_out_of_range(spark):
    df = spark.createDataFrame(
        [(5, "a", 2), (5, "b", 2), (None, "z", 9), (24, "y", 1), (-1, "x", 1)],
        "hour_of_day int, host string, session_count long",
    )
    out = sorted(tuple(r) for r in fill_hours(df, {"host": "none", "session_count": 0}).collect())
    assert len(out) == 25
    assert (5, "a", 2) in out and (5, "b", 2) in out
    assert all(0 <= h <= 23 for h, _, _ in out)
    assert (0, "none", 0) in out


def test_above_quantile_per_partition(spark):
    rows = [("d1", f"n{i}", v) for i, v in enumerate([301, 400, 500, 1000])] + [("d2", "m", 700)]
    df = spark.createDataFrame(rows, "log_date string, location string, total_logs long")
    got = sorted((r.log_date, r.location) for r in above_quantile(df, "total_logs", 0.95, ["log_date"]).collect())
    assert got == [("d1", "n3")]


def test_top_ties_and_top_k(spark):
    df = spark.createDataFrame([("g", "a", 3), ("g", "b", 3), ("g", "c", 1), ("h", "d", 2)], "g string, m string, v long")
    assert sorted((r.g, r.m) for r in top_ties(df, ["g"], "v").collect()) == [("g", "a"), ("g", "b"), ("h", "d")]
    assert [r.m for r in top_k(df, "v", "m", 2).collect()] == ["a", "b"]


def test_partitioned_table_with_mistyped_file_is_rejected(spark, tmp_dir):
    table = f"{tmp_dir}/by_date"
    good = spark.range(2).select(
        *[(F.lit(None).cast("int") if c in ("pid", "day_of_month") else F.lit("x")).alias(c) for c in LOG_COLUMNS if c != "log_date"]
    )
    good.write.parquet(f"{table}/log_date=2026.01.01")
    assert read_logs(spark, table).count() == 2
    bad = spark.range(2).select(
        *[(F.col("id") if c == "pid" else F.lit("x")).alias(c) for c in LOG_COLUMNS if c != "log_date"]
    )
    bad.write.parquet(f"{table}/log_date=2026.01.02")
    with pytest.raises(LogTableSchemaError):
        read_logs(spark, table)
