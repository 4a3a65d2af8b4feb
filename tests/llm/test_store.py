"""How long intermediate tables and the files behind them stay. All rows are made up for the tests."""

from __future__ import annotations

import time
from pathlib import Path

from pyspark.sql import functions as F

from logscope.llm.store import CLEANUP, discard, new_folder, stored, temporary


def _shuffle_files(spark) -> set[str]:
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    return {path.name for folder in folders for path in Path(folder).rglob("shuffle_*.data")}


def test_shuffle_files_go_with_the_query(spark):
    before, setting = _shuffle_files(spark), spark.conf.get(CLEANUP, None)
    table = stored(spark.range(1000).groupBy(F.col("id") % 7).count(), "counts")
    for _ in range(100):  # They are removed in the background.
        if _shuffle_files(spark) <= before:
            break
        time.sleep(0.1)
    assert _shuffle_files(spark) <= before
    assert table.count() == 7 and spark.conf.get(CLEANUP, None) == setting


def test_discarded_tables_go_at_once(spark):
    with temporary():
        first, second = Path(new_folder(spark, "first")), Path(new_folder(spark, "second"))
        for folder in (first, second):
            folder.mkdir(parents=True)
        discard("first")
        assert not first.exists() and second.exists()
    assert not second.exists()
