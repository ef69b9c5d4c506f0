"""Temporary storage in the cluster's shared checkpoint directory.

Intermediate results are materialized as Parquet, so they survive executor loss and Spark can plan
the next step with accurate size statistics. Each process uses its own subdirectory.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from trackside.files import Folder
from trackside.session import default_settings

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_COALESCE_CACHED_SETTING = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_RUN_DIR_NAME = f"trackside-{uuid.uuid4().hex}"


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode falls back to a temp directory."""
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if context.master.startswith("local"):
        return _get_local_temp_root()
    raise RuntimeError(
        f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
    )


@cache
def _get_local_temp_root() -> str:
    return tempfile.mkdtemp(prefix="trackside-")


def new_checkpoint_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_checkpoint_root(spark)}/{_RUN_DIR_NAME}/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_workspace(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the checkpoint directories that this process created within the block.

    DataFrames are lazy and may read those directories, so write or collect them inside the block.
    """
    run_dir = Folder(spark, f"{get_checkpoint_root(spark)}/{_RUN_DIR_NAME}")
    existing_names = set(run_dir.names())
    try:
        yield
    finally:
        for name in set(run_dir.names()) - existing_names:
            run_dir.remove(name)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to Parquet and read them back to truncate their lineage."""
    return _materialize_to_parquet(rows, new_checkpoint_path(rows.sparkSession, label))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within the block. Spark recomputes any lost partitions."""
    # Without this, a small cached result keeps one partition per shuffle task.
    with default_settings(rows.sparkSession, {_COALESCE_CACHED_SETTING: "true"}):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


class IterationCheckpoint:
    """A checkpoint for the state of an iterative job. Only the latest version is retained."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._path = new_checkpoint_path(spark, label)
        self._folder = Folder(spark, self._path)
        self._version = 0

    def save(self, rows: DataFrame) -> DataFrame:
        """Save the next version. DataFrames backed by earlier versions can no longer be read."""
        materialized = _materialize_to_parquet(
            rows, f"{self._path}/v{self._version + 1}"
        )
        if self._version:
            self._folder.remove(f"v{self._version}")
        self._version += 1
        return materialized


def _materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    # Shuffle files are not read again after the write, so Spark can clean them up immediately.
    with default_settings(rows.sparkSession, {_SHUFFLE_CLEANUP_SETTING: "true"}):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
