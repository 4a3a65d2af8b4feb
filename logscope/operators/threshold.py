"""Exact and approximate percentile thresholds over per-key totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _quantile(measure: str, q: float, accuracy: int | None) -> Column:
    if accuracy is None:
        # Exact, linearly interpolated. The aggregation buffer is a map of
        # distinct value -> count, merged from partial aggregates.
        return F.percentile(F.col(measure), F.lit(q))
    return F.percentile_approx(F.col(measure), F.lit(q), F.lit(accuracy))


def quantile_threshold(df: DataFrame, measure: str, q: float, accuracy: int | None = None) -> DataFrame:
    """One row: ``n`` (rows of ``df``) and ``threshold`` (quantile ``q`` of ``measure``).

    The threshold is NULL on empty input.
    """
    return df.agg(F.count(F.lit(1)).alias("n"), _quantile(measure, q, accuracy).cast("double").alias("threshold"))


def above_quantile(
    df: DataFrame,
    measure: str,
    q: float,
    partition_by: Sequence[str] = (),
    accuracy: int | None = None,
) -> DataFrame:
    """Rows whose ``measure`` is strictly above the ``q`` quantile of their partition.

    ``accuracy=None`` uses the exact interpolated percentile; an integer uses
    ``percentile_approx`` with that accuracy (rank error about ``1/accuracy``).

    Without ``partition_by`` the threshold is a scalar subquery: a global
    aggregate (partial per task, merged once) compared as a constant, with no
    cross join and no single-partition window. Catalyst prunes the subquery's
    own read to the columns the threshold needs, so over the log table it
    re-reads only narrow key columns. With ``partition_by`` it is a window
    aggregate per partition over per-key rows.
    """
    if not partition_by:
        threshold = df.select(_quantile(measure, q, accuracy).cast("double")).scalar()
        return df.filter(F.col(measure) > threshold)
    w = Window.partitionBy(*partition_by)
    return (
        df.withColumn("_threshold", _quantile(measure, q, accuracy).over(w).cast("double"))
        .filter(F.col(measure) > F.col("_threshold"))
        .drop("_threshold")
    )
