"""Completing hour-of-day results so every hour 0-23 has a row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fill_hours(df: DataFrame, defaults: dict, hour: str = "hour_of_day") -> DataFrame:
    """Every hour 0-23 with the rows of ``df`` for that hour, or one filler row.

    Hours with several rows (ties) keep them all, NULL values included. Rows of
    ``df`` whose hour is NULL or outside 0-23 are dropped. ``defaults`` gives the
    values of a filler row; columns without one are NULL there. The 24-hour spine
    is a fixed-size generated table; the input is at most one row per (hour,
    member), and the join keys on the hour.
    """
    spine = df.sparkSession.range(24).select(F.col("id").cast("int").alias(hour))
    present = df.filter(F.col(hour).between(0, 23)).withColumn("_found", F.lit(True))
    filled = [
        F.when(F.col("_found"), F.col(c)).otherwise(F.lit(defaults.get(c))).alias(c) for c in df.columns if c != hour
    ]
    return spine.join(present, hour, "left").select(F.col(hour), *filled)
