"""Locations: dataset tables and per-run work folders on shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def table_path(dataset: str, table: str) -> str:
    """Path of ``table`` stored as ``<dataset>/<table>.parquet`` (any Hadoop URI)."""
    return f"{dataset.rstrip('/')}/{table}.parquet"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    Work that must outlive an executor (written tables, stream checkpoints) goes
    under this folder, never to a machine-local temporary directory.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    return base.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the shared checkpoint folder, unique to this call."""
    return f"{shared_dir(spark)}/logscope/{label}-{uuid.uuid4().hex}"
