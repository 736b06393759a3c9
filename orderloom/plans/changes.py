"""Before and after images of the orders changed by merges, computed without a full warehouse scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.model import ORDER_ITEMS, ORDERS, Shop, Table
from orderloom.operators.key_filter import KeyFilter
from orderloom.operators.rows import union_all
from orderloom.operators.upserts import is_change
from orderloom.sources.scratch import materialize
from orderloom.sources.versions import Version
from orderloom.sources.warehouse import Warehouse

_MAX_LISTED_IDS = 1_000


def merges_between(
    warehouse: Warehouse, start: int, end: Version
) -> list[Version] | None:
    """Return the versions after ``start`` through ``end``, oldest first, or ``None`` if any is not a merge."""
    lineage = [end]
    while lineage[0] and lineage[0].number > start:
        lineage.insert(0, warehouse.merged_from(lineage[0]))
    return lineage[1:] if lineage[0] else None


def _order_id_pushdown_filter(order_ids_df: DataFrame) -> Column:
    """Build a predicate for Parquet page skipping: an ``IN`` list for a few ids, otherwise their min/max range."""
    count, min_id, max_id = order_ids_df.agg(
        F.count("*"), F.min("order_id"), F.max("order_id")
    ).first()
    if count > _MAX_LISTED_IDS:
        return F.col("order_id").between(min_id, max_id)
    return F.col("order_id").isin([row.order_id for row in order_ids_df.collect()])


def get_changed_orders(
    warehouse: Warehouse,
    merges: Sequence[Version],
    tables: Sequence[Table] = (ORDERS, ORDER_ITEMS),
) -> tuple[Shop, Shop]:
    """Return all rows of the orders that consecutive merges changed in ``tables``, before and after those merges.

    Only the before state is looked up. The after state is derived by applying the changes, so new rows need not move.
    """
    changes = {
        table: warehouse.table(table).changes(*merges).filter(is_change())
        for table in tables
    }
    changed_order_id = F.explode(F.array("order_id", "before.order_id")).alias(
        "order_id"
    )
    changed_filter = KeyFilter.of(
        union_all(df.select(changed_order_id) for df in changes.values())
        .dropna()
        .distinct()
    )
    base_snapshot = warehouse.open(warehouse.merged_from(merges[0]))
    pushdown_filter = _order_id_pushdown_filter(changed_filter.keys)

    def read_before_state(table: Table) -> DataFrame:
        df = base_snapshot[table].filter(pushdown_filter)
        key_filter = changed_filter.narrowed_to(df.select("order_id").distinct())
        return materialize(
            key_filter.candidates(df)
            .join(key_filter.keys, "order_id", "left_semi")
            .select(table.columns)
        )

    before = Shop(read_before_state)

    def apply_changes(table: Table) -> DataFrame:
        upserts_df = changes[table]
        replaced_df = upserts_df.filter(F.col("before").isNotNull())
        if len(merges) > 1:
            latest_row = F.max_by(F.struct(table.columns), "layer").alias("last")
            upserts_df = upserts_df.groupBy(table.key).agg(latest_row).select("last.*")
        return upserts_df.select(table.columns).unionByName(
            before[table].join(replaced_df, table.key, "left_anti")
        )

    return before, Shop(apply_changes)
