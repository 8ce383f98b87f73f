"""Intermediate tables stored in the cluster's shared directory so that they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from broadsheet.filesystem import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
LARGE_TABLE_SETTING = "spark.broadsheet.largeTableBytes"
DEFAULT_LARGE_TABLE_BYTES = 64 * 1024 * 1024

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="broadsheet-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    parent_dir = (
        _scope_folder.get()
        or f"{shared_folder(spark)}/broadsheet-{spark.sparkContext.applicationId}"
    )
    return f"{parent_dir}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Place scratch paths created in this context under a dedicated directory, and delete it on exit."""
    scope_dir = scratch_path(spark, "scope")
    token = _scope_folder.set(scope_dir)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        Location(spark, scope_dir).remove()


def materialize(
    df: DataFrame, path: str | None = None, compression: str | None = None
) -> DataFrame:
    """Write ``df`` to Parquet and read it back to truncate its lineage and get accurate size statistics."""
    spark = df.sparkSession
    path = path or scratch_path(spark, "table")
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``. Use instead of :func:`materialize` when partitioning and row order must be preserved."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint()


def is_large(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate for ``df`` justifies an extra job to avoid shuffling it."""
    threshold_bytes = int(
        df.sparkSession.conf.get(LARGE_TABLE_SETTING, str(DEFAULT_LARGE_TABLE_BYTES))
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        > threshold_bytes
    )


def prepare_for_join(filtered_df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Materialize a potentially small ``filtered_df`` before a join if ``other_df`` is large.

    The optimizer cannot estimate filter selectivity, so it would shuffle ``other_df``. Materializing
    ``filtered_df`` exposes its actual size, and the optimizer then broadcasts it only if it is small enough.
    """
    return materialize(filtered_df) if is_large(other_df) else filtered_df


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join a large ``df`` with ``keys_df`` to reduce shuffle in later joins. Return a small ``df`` unfiltered."""
    if not is_large(df):
        return df
    return materialize(
        df.join(materialize(keys_df.distinct()), keys_df.columns, "left_semi")
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` and unpersist it on exit. Lineage is preserved, so lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
