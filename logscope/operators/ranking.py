"""Top-of-group selection: all rows tied at a group's maximum, and global top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_ties(df: DataFrame, group_keys: Sequence[str], measure: str) -> DataFrame:
    """Keep every row whose ``measure`` equals the largest of its group (ties kept).

    Written as ``rank() = 1`` so Spark plans a ``WindowGroupLimit`` that drops
    losing rows before the window's shuffle. Meant for already aggregated
    input: one row per (group, member), so a group holds at most as many rows
    as it has members, however many log lines fed them.
    """
    w = Window.partitionBy(*group_keys).orderBy(F.col(measure).desc())
    return df.withColumn("_rank", F.rank().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def top_k(df: DataFrame, measure: str, key: str, k: int = 10) -> DataFrame:
    """The ``k`` rows with the largest ``measure``, ties broken by ``key`` ascending (NULL last).

    Planned as ``TakeOrderedAndProject``: each task keeps its own top ``k`` and
    only those reach the final merge.
    """
    return df.orderBy(F.col(measure).desc(), F.col(key).asc_nulls_last()).limit(k)


def sort_small(df: DataFrame, *cols) -> DataFrame:
    """Sort a small, bounded report (hours of a day, tied leaders) for presentation.

    The final rows are moved to one partition and sorted there: unlike a
    global ``orderBy`` this needs no sampling job to pick range boundaries,
    and unlike ``coalesce(1)`` it keeps the upstream stage parallel. Only for
    results bounded by a small key space, never for log rows.
    """
    return df.repartition(1).sortWithinPartitions(*cols)
