"""Intermediate tables on the cluster's shared storage.

Such a table lives as long as something may read it: to the end of the enclosing
``temporary`` block, or else of the process that wrote it.
"""

from __future__ import annotations

import atexit
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from logscope.paths import new_work_dir

#: Lets Spark delete a query's shuffle files when it ends, not when their owner is collected as garbage.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Folders of this process that are still there, in one list per open block.
_written: list[list] = [[]]


def new_folder(spark: SparkSession, label: str, outer: bool = False) -> str:
    """A new folder under ``spark.checkpoint.dir``; with ``outer`` it outlives the innermost ``temporary`` block."""
    path = new_work_dir(spark, label)
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    _written[-2 if outer and len(_written) > 1 else -1].append((label, files, place))
    return path


def stored(df: DataFrame, label: str, outer: bool = False) -> DataFrame:
    """Write ``df`` once to a new folder and read it back.

    Later stages read the files instead of repeating the work, and a lost
    executor costs only its own tasks. Shuffle files go as soon as the table is written.
    """
    spark = df.sparkSession
    path = new_folder(spark, label, outer)
    before = spark.conf.get(CLEANUP, None)
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(CLEANUP)
        else:
            spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary() -> Iterator[None]:
    """Remove the folders that are made inside the block when it ends."""
    _written.append([])
    try:
        yield
    finally:
        _remove(_written.pop())


def discard(label: str) -> None:
    """Remove what the innermost ``temporary`` block has written as ``label`` and nothing reads any more."""
    done = [folder for folder in _written[-1] if folder[0] == label]
    _written[-1] = [folder for folder in _written[-1] if folder[0] != label]
    _remove(done)


def _remove(folders: list) -> None:
    for _, files, place in folders:
        files.delete(place, True)


@atexit.register
def _remove_all() -> None:
    for folders in _written:
        _remove(folders)
