"""Global row numbers, running totals and ranks, without a single-partition window.

The table is range-partitioned and each partition is aggregated to one row. The aggregates of all preceding partitions
are accumulated into an offset, which is added to each row's partition-local result. The sort order must end in a
unique key, so that ties and skewed groups are split across partitions like any other rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from orderloom.functions.money import coalesce_zero
from orderloom.sources.scratch import checkpoint

SortOrder = Sequence[Column | str]


def _range_partition(df: DataFrame, order: SortOrder) -> DataFrame:
    """Sort into range partitions. Bounds are sampled, so a checkpoint is needed to keep them stable across reads."""
    id_columns = {
        "_slice": F.spark_partition_id(),
        "_step": F.monotonically_increasing_id(),
    }
    return checkpoint(df.orderBy(*order).withColumns(id_columns))


def _within_partition_window(frame_end: int = Window.currentRow) -> WindowSpec:
    return (
        Window.partitionBy("_slice")
        .orderBy("_step")
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )


def _preceding_partitions_window() -> WindowSpec:
    return Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)


def _all_partitions_window() -> WindowSpec:
    return Window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def _join_partition_aggregates(
    partitioned_df: DataFrame, **aggregates: Column
) -> DataFrame:
    """Join per-partition aggregates to each row. Broadcasting is safe, with at most one row per shuffle partition."""
    aggregates_df = partitioned_df.groupBy("_slice").agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return partitioned_df.join(F.broadcast(aggregates_df), "_slice")


def with_position(df: DataFrame, order: SortOrder) -> DataFrame:
    """Add each row's 1-based ``position`` in the sort order, and the table's ``row_count``."""
    partition_size = F.count("*")
    with_offsets_df = _join_partition_aggregates(
        _range_partition(df, order),
        _shift=coalesce_zero(F.sum(partition_size).over(_preceding_partitions_window()))
        - F.min("_step")
        + 1,
        row_count=F.sum(partition_size).over(_all_partitions_window()),
    )
    return with_offsets_df.withColumn(
        "position", F.col("_step") + F.col("_shift")
    ).drop("_slice", "_step", "_shift")


def ntile(position: Column, row_count: Column, num_buckets: int) -> Column:
    """Compute SQL's ``NTILE``: consecutive 1-based buckets whose sizes differ by at most one, larger ones first."""
    remainder = row_count % num_buckets
    bucket_size = ((row_count - remainder) / num_buckets).cast("long")
    upper_bounds = [
        bucket_size * bucket + F.least(remainder, F.lit(bucket))
        for bucket in range(1, num_buckets)
    ]
    return sum(((position > bound).cast("int") for bound in upper_bounds), F.lit(1))


def with_running_total(df: DataFrame, order: SortOrder, amount_col: str) -> DataFrame:
    """Add a column's inclusive ``running_total`` and its ``grand_total``. Rows are returned in sort order."""
    with_totals_df = _join_partition_aggregates(
        _range_partition(df, order),
        _carried=coalesce_zero(
            F.sum(F.sum(amount_col)).over(_preceding_partitions_window())
        ),
        grand_total=F.sum(F.sum(amount_col)).over(_all_partitions_window()),
    ).repartitionByRange("_slice")
    running_total = F.col("_carried") + coalesce_zero(
        F.sum(amount_col).over(_within_partition_window())
    )
    return with_totals_df.withColumn("running_total", running_total).drop(
        "_slice", "_step", "_carried"
    )


def with_previous(df: DataFrame, order: SortOrder, value: Column) -> DataFrame:
    """Add ``previous``, the last non-null value in the preceding rows. Used in place of ``LAG`` and as-of joins."""
    last_in_partition = F.max_by(value, F.when(value.isNotNull(), F.col("_step")))
    joined_df = _join_partition_aggregates(
        _range_partition(df, order),
        _carried=F.last(last_in_partition, True).over(_preceding_partitions_window()),
    )
    previous = F.coalesce(
        F.last(value, True).over(_within_partition_window(-1)), "_carried"
    )
    return joined_df.withColumn("previous", previous).drop(
        "_slice", "_step", "_carried"
    )


def with_dense_rank(df: DataFrame, group: str, measure: str, key: str) -> DataFrame:
    """Add each row's dense ``rank`` by descending measure within its group, for groups of any size.

    Null forms its own group. The measure must not be null. Output is sorted by group, rank and key. Only the first
    group in a partition can have a rank offset, so at most one row per partition is broadcast.
    """
    partitioned_df = _range_partition(df, [group, F.desc(measure), key])
    stats_df = partitioned_df.groupBy(
        F.col("_slice").alias("_part"), F.col(group).alias("_group")
    ).agg(
        F.count_distinct(measure).alias("values"),
        F.max(measure).alias("first"),
        F.min(measure).alias("last"),
    )
    group_window = Window.partitionBy("_group").orderBy("_part")
    has_boundary_tie = F.col("first").eqNullSafe(F.lag("last").over(group_window))
    offsets_df = stats_df.withColumn(
        "new_values", F.col("values") - has_boundary_tie.cast("int")
    ).select(
        "_part",
        "_group",
        (F.sum("new_values").over(group_window) - F.col("values")).alias("_carried"),
    )
    local_rank = F.dense_rank().over(
        Window.partitionBy("_slice", group).orderBy(F.desc(measure))
    )
    join_condition = (F.col("_slice") == F.col("_part")) & F.col(group).eqNullSafe(
        F.col("_group")
    )
    return (
        partitioned_df.join(
            F.broadcast(offsets_df.filter(F.col("_carried") > 0)),
            join_condition,
            "left",
        )
        .repartitionByRange("_slice")
        .withColumn("rank", local_rank + coalesce_zero("_carried"))
        .sortWithinPartitions("_step")
        .select(*df.columns, "rank")
    )


def top_per_group(df: DataFrame, group: str, order: SortOrder, n: int) -> DataFrame:
    """Return the top ``n`` rows per group, with their ``position``.

    No range partitioning is needed: Spark applies a small limit in each task before the shuffle, which reduces skew.
    """
    position = F.row_number().over(Window.partitionBy(group).orderBy(*order))
    return df.withColumn("position", position).filter(F.col("position") <= n)
