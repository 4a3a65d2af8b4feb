"""An idempotent changelog sink for running aggregates, and its reader.

In update mode each micro-batch carries the new value of every key it
changed. ``changelog_sink`` writes that batch to its own folder
``batch_id=<n>`` with overwrite, so a batch replayed after a failure replaces
its earlier attempt instead of adding to it. Every so many batches the latest
values of all keys are written as a snapshot. ``read_latest`` returns, per key,
the current value of the running aggregate from the newest snapshot and the
batches after it, however long the stream has run.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch_id"
#: Batches between two snapshots.
SNAPSHOT_EVERY = 20


def changelog_sink(path: str, keys: Sequence[str], every: int = SNAPSHOT_EVERY) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function adding each batch's updated rows, one per ``keys``, under ``path``.

    Batches that this function wrote are removed once two snapshots cover them, so
    a reader that has just found the older one still finds all that it needs.
    """
    written: list[int] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")
        written.append(batch_id)
        if (batch_id + 1) % every:
            return
        covered = _newest_snapshot(spark, path, before=batch_id)
        latest = read_latest(spark, path, keys, batch.schema, before=batch_id)
        latest.write.mode("overwrite").parquet(f"{path}/_snapshots/{BATCH}={batch_id}")
        for old in {b for b in written if b <= covered}:
            place = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{BATCH}={old}")
            place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)
        written[:] = [b for b in written if b > covered]

    return write


def _newest_snapshot(spark: SparkSession, path: str, before: int | None = None) -> int:
    """The last batch in the newest finished snapshot, or -1."""
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_snapshots/{BATCH}=*/_SUCCESS")
    found = done.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(done) or []
    numbers = [int(f.getPath().getParent().getName().split("=")[1]) for f in found]
    return max((n for n in numbers if before is None or n < before), default=-1)


def read_latest(
    spark: SparkSession, path: str, keys: Sequence[str], schema: T.StructType, before: int | None = None
) -> DataFrame:
    """Latest row per key from a changelog written by :func:`changelog_sink`.

    ``schema`` is the aggregate's row schema; an empty DataFrame of that schema
    is returned when no batch has been written yet. Snapshots of the batch ``before``
    and later ones are left aside.
    """
    log_schema = T.StructType(list(schema.fields) + [T.StructField(BATCH, T.LongType(), True)])
    snapshot = _newest_snapshot(spark, path, before)
    try:
        log = spark.read.schema(log_schema).parquet(path).where(F.col(BATCH) > snapshot)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise
    if snapshot >= 0:
        base = spark.read.schema(schema).parquet(f"{path}/_snapshots/{BATCH}={snapshot}")
        log = log.unionByName(base.withColumn(BATCH, F.lit(snapshot).cast("long")))
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values]).select(*schema.fieldNames())
