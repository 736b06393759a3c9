"""Full-row upserts by key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.key_filter import KeyFilter

INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"
UNCHANGED = "unchanged"
RETAINED = "kept"


def is_change() -> Column:
    """Return whether a row's ``action`` is an insert, update or delete."""
    return F.col("action").isin(INSERTED, UPDATED, DELETED)


def with_upsert_action(
    source_df: DataFrame, target_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Add each source row's ``action``: ``inserted``, ``updated`` or ``unchanged``. Keys must be unique and non-null.

    Updated rows also get the existing target row as ``before``. Both sides are prefiltered to the keys they may
    share, to avoid shuffling new and unaffected rows.
    """
    row = F.struct(target_df.columns)
    existing_row = F.col("stored")
    key_filter = KeyFilter.of(source_df.select(keys)).narrowed_to(
        target_df.select(keys)
    )
    existing_df = key_filter.candidates(target_df).select(*keys, row.alias("stored"))
    joined_df = key_filter.candidates(source_df).join(existing_df, keys, "left")
    action = (
        F.when(existing_row.isNull(), INSERTED)
        .when(existing_row == row, UNCHANGED)
        .otherwise(UPDATED)
    )
    return joined_df.unionByName(
        key_filter.others(source_df), allowMissingColumns=True
    ).select(
        *target_df.columns,
        action.alias("action"),
        F.when(existing_row != row, existing_row).alias("before")
    )
