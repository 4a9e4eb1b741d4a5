"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from roadlake.sources import files

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory set in `spark.checkpoint.dir`. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="roadlake-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def is_shared_path(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is guaranteed to resolve to the same location on every executor.

    On a cluster, a `file:` path qualifies only if it is under `spark.checkpoint.dir`.
    """
    uri = files.qualify_path(spark, path)
    if not uri.startswith("file:") or spark.sparkContext.master.startswith("local"):
        return True
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    return bool(checkpoint_dir) and uri.startswith(
        f"{files.qualify_path(spark, checkpoint_dir)}/"
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Write `rows` to Parquet in the shared scratch directory with the given writer `options`, and read them back.

    Downstream steps get column pruning and accurate size statistics, and executor loss costs only a re-read.
    """
    path = new_scratch_path(rows.sparkSession, "step")
    rows.write.options(**(options or {})).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def truncate_lineage(rows: DataFrame) -> DataFrame:
    """Reliably checkpoint `rows` so the query plan does not keep growing across iterations."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()
