"""Scratch storage in the cluster's shared checkpoint directory, where data survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderloom.session import is_local_mode
from orderloom.sources import folders
from orderloom.sources.tables import overwrite_table

BROADCAST_BYTES = 32 * 2**20

_ROW_OVERHEAD_BYTES = 64

_table_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scoped_temp_paths: ContextVar[list[str]] = ContextVar("short_lived")


def _get_scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary one only in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        folder = folders.create_temp_folder(spark, tempfile.gettempdir(), "orderloom")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty scratch folder that is deleted when the application exits."""
    return folders.create_temp_folder(spark, _get_scratch_root(spark), prefix)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to truncate its lineage, preserving its partitions."""
    _get_scratch_root(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, so it is computed only once.

    Unlike a checkpoint, a table gives the optimizer accurate size statistics and supports column pruning.
    """
    folder = scratch_folder(df.sparkSession, "table")
    _scoped_temp_paths.get([]).append(folder)
    materialized_df = overwrite_table(df, f"{folder}/rows")
    _table_folders[materialized_df] = folder
    return materialized_df


@contextmanager
def short_lived_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables that this thread materialized inside the block."""
    token = _scoped_temp_paths.set(temp_paths := [])
    try:
        yield
    finally:
        _scoped_temp_paths.reset(token)
        for folder in temp_paths:
            folders.delete_path(spark, folder)


def replace_materialized(previous_df: DataFrame, next_df: DataFrame) -> DataFrame:
    """Materialize the next iteration's result, then delete the previous table, which must not be read again."""
    materialized_df = materialize(next_df)
    if folder := _table_folders.pop(previous_df, None):
        folders.delete_path(next_df.sparkSession, folder)
    return materialized_df


def estimate_row_bytes(*columns: str) -> Column:
    """Estimate the memory per row, in bytes, needed to broadcast these columns."""
    return F.octet_length(F.struct(*columns).cast("string")) + _ROW_OVERHEAD_BYTES


def materialize_lookup_table(
    df: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Materialize a lookup table and add a broadcast hint if it fits within ``broadcast_bytes``.

    The threshold applies to the estimated uncompressed size. For larger tables, Spark chooses the join strategy.
    """
    observation = Observation()
    lookup_df = materialize(
        df.observe(observation, F.sum(estimate_row_bytes("*")).alias("bytes"))
    )
    return (
        F.broadcast(lookup_df)
        if (observation.get["bytes"] or 0) <= broadcast_bytes
        else lookup_df
    )
