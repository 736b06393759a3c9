"""Skew-safe helpers for combining, repartitioning and expanding rows."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 1_000_000

_MIN_ROWS_PER_TASK = 50_000
_REPEATS_PER_ROW = 10_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames that have the same column names."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def repartition_for_expansion(
    df: DataFrame, *keys: str, output_rows: int | None = None
) -> DataFrame:
    """Repartition across the shuffle partitions before a step that multiplies the row count.

    Adaptive query execution (AQE) sizes tasks by input, so it would put a small but expensive input in one task.
    If the step's ``output_rows`` is known, the partition count is capped to suit that size.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if output_rows is not None:
        num_partitions = min(num_partitions, output_rows // _MIN_ROWS_PER_TASK + 1)
    return df.repartition(num_partitions, *keys)


def repartition_by_workload(df: DataFrame, *keys: str, work_rows: int) -> DataFrame:
    """Repartition by non-skewed keys for a step that holds a total of ``work_rows`` in memory.

    The task count scales with the workload, bounding memory per task regardless of the session's shuffle partitions.
    """
    parallelism = min(
        df.sparkSession.sparkContext.defaultParallelism, work_rows // _MIN_ROWS_PER_TASK
    )
    return df.repartition(max(parallelism, work_rows // ROWS_PER_TASK + 1), *keys)


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, on: str | list[str] | Column, how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to one that was just aggregated by the join key.

    AQE splits a skewed partition only if both sides of the join come directly from a shuffle, which an aggregate
    on the join key does not. The rebalance hint adds a stage boundary that re-enables this. It also exposes the
    aggregate's actual size, so a small one is broadcast.
    """
    return df.join(agg_df.hint("rebalance"), on, how)


def repeat_rows(
    df: DataFrame,
    count_col: str,
    piece_size: int = _REPEATS_PER_ROW,
    output_rows: int | None = None,
) -> DataFrame:
    """Invert ``groupBy().count()``: repeat each row ``count_col`` times, replacing the count with a 1-based index.

    Large counts are split into chunks, which are distributed across tasks before being exploded.
    """
    max_index = F.col(count_col)
    chunk_starts = F.sequence(max_index, F.lit(1), F.lit(-piece_size))
    repeat_indices = F.sequence(
        max_index, F.greatest(max_index - piece_size + 1, F.lit(1))
    )
    chunks_df = df.filter(max_index > 0).withColumn(count_col, F.explode(chunk_starts))
    return repartition_for_expansion(
        chunks_df, *chunks_df.columns, output_rows=output_rows
    ).withColumn(count_col, F.explode(repeat_indices))
