"""Upsert an export into stored data. Rows are inserted or fully replaced, and never deleted.

Each merge writes only the incoming rows to a new version and publishes it as the last step. An interrupted merge is
safe to rerun: the previous version is intact, and merging the same rows twice changes no values.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.model import ORDER_ITEMS, ORDERS, Shop, Table
from orderloom.operators.concurrency import run_concurrently
from orderloom.operators.key_filter import KeyFilter
from orderloom.operators.keys import MISSING_PARENT, KeyCheck, find_orphans
from orderloom.operators.rows import join_aggregate, union_all
from orderloom.operators.upserts import (
    INSERTED,
    RETAINED,
    UNCHANGED,
    UPDATED,
    with_upsert_action,
)
from orderloom.plans.loading import count_by_value, union_table_summaries
from orderloom.sources import folders
from orderloom.sources.layers import VersionedTable
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import overwrite_table
from orderloom.sources.versions import Version
from orderloom.sources.warehouse import Warehouse, quarantine_path

REJECTED = "rejected"

# The outcome of a row that an earlier load or merge quarantined for a missing parent.
STILL_WAITING = "still_waiting"


def _read_pending_rows(
    warehouse: Warehouse, table: Table, version: Version
) -> DataFrame:
    is_pending = F.col("outcome").isin(MISSING_PARENT, STILL_WAITING)
    return warehouse.quarantine(table, version).filter(is_pending).drop("outcome")


def _prefilter_keys(pending: DataFrame, lookup: DataFrame, join_key: str) -> DataFrame:
    """Select the join key from a large table, filtering out most values that match no pending row."""
    return KeyFilter(pending.select(join_key), pending.count()).candidates(
        lookup.select(join_key)
    )


def _exclude_resent_rows(
    pending: DataFrame, incoming: DataFrame, key: str
) -> DataFrame:
    return find_orphans(pending, _prefilter_keys(pending, incoming, key), key)


def commit_merge(warehouse: Warehouse, incoming: Shop, source: str = "") -> Version:
    """Merge four cleaned tables into the warehouse, validating foreign keys against the merged parent tables.

    Rows previously quarantined for a missing parent stay in quarantine, unless their key is in the incoming data.
    """
    base = warehouse.current()

    def merge_table(version: Version, table: Table) -> None:
        validation = KeyCheck.run(
            incoming[table], table, warehouse.open(version).parents(table)
        ).screen()
        changes = with_upsert_action(
            validation.accepted, warehouse.open(base)[table], [table.key]
        )
        quarantined = validation.rejected
        if table.parents and folders.exists(
            warehouse.spark, quarantine_path(base, table)
        ):
            pending = _exclude_resent_rows(
                _read_pending_rows(warehouse, table, base), incoming[table], table.key
            )
            quarantined = quarantined.unionByName(
                pending.withColumn("outcome", F.lit(STILL_WAITING))
            )
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.table(table).write_changes(version, base, changes),
            lambda: overwrite_table(quarantined, quarantine_path(version, table)),
        )

    return warehouse.build_version(merge_table, merged_from=base.name, source=source)


def merge_export(warehouse: Warehouse, incoming: Shop) -> DataFrame:
    """Merge an export using :func:`commit_merge`, and compute row counts from the written data.

    Returns the ``inserted``, ``updated``, ``unchanged``, ``rejected`` and ``rows_after`` counts per table.
    """
    published_version = commit_merge(warehouse, incoming)

    def count_actions(table: Table) -> DataFrame:
        accepted = warehouse.table(table).changes(published_version).select("action")
        rejected = warehouse.quarantine(table, published_version).select(
            F.lit(REJECTED)
        )
        stored = warehouse.open(published_version)[table].select(F.lit("rows_after"))
        count_exprs = count_by_value(
            "action", (INSERTED, UPDATED, UNCHANGED, REJECTED, "rows_after")
        )
        return accepted.union(rejected).union(stored).agg(*count_exprs)

    return union_table_summaries(count_actions)


def with_pending_rows(warehouse: Warehouse, incoming: Shop) -> Shop:
    """Union the incoming tables with rows quarantined only for a missing parent, which this batch may contain.

    An incoming row supersedes a pending row with the same key. Rows whose parent is still missing remain pending.
    """
    version = warehouse.current()

    def open_table(table: Table) -> DataFrame:
        if not table.parents:
            return incoming[table]
        return incoming[table].unionByName(
            _exclude_resent_rows(
                _read_pending_rows(warehouse, table, version),
                incoming[table],
                table.key,
            )
        )

    return Shop(open_table)


def retry_quarantined_rows(warehouse: Warehouse, incoming: Shop) -> DataFrame:
    """Merge an export together with the pending rows, and return the status of each pending row.

    ``outcome`` is ``superseded`` (by a row in the export), ``recovered`` or ``waiting``, in which case ``missing_link``
    names the first unresolved foreign key. ``stored`` indicates whether the table now contains the ``row_key``.
    """
    base = warehouse.current()
    merged = warehouse.open(
        commit_merge(warehouse, with_pending_rows(warehouse, incoming))
    )

    def get_retry_outcomes(table: Table) -> DataFrame:
        pending = _read_pending_rows(warehouse, table, base)
        lookups = [
            (incoming[table], table.key, "resent"),
            (merged[table], table.key, "stored"),
        ]
        lookups += [
            (merged[parent], parent.key, parent.name) for parent in table.parents
        ]
        flagged = pending
        for lookup, join_key, flag_column in lookups:
            lookup_keys = (
                _prefilter_keys(pending, lookup, join_key)
                .distinct()
                .withColumn(flag_column, F.lit(True))
            )
            flagged = join_aggregate(flagged, lookup_keys, join_key, "left")

        missing_fk = F.coalesce(
            *[
                F.when(F.col(parent.name).isNull(), parent.key)
                for parent in table.parents
            ]
        )
        outcome = (
            F.when(F.col("resent"), "superseded")
            .when(missing_fk.isNull(), "recovered")
            .otherwise("waiting")
        )
        return flagged.select(
            F.lit(table.name).alias("table_name"),
            F.col(table.key).alias("row_key"),
            outcome.alias("outcome"),
            F.when(F.col("resent").isNull(), missing_fk).alias("missing_link"),
            F.col("stored").isNotNull().alias("stored"),
        )

    return union_all(get_retry_outcomes(table) for table in (ORDERS, ORDER_ITEMS))


def quarantine_invalid_keys(
    incoming: DataFrame, table: Table, quarantine_folder: str
) -> DataFrame:
    """Return the deduplicated rows with a valid key, and overwrite ``<quarantine_folder>/<table>`` with the rest."""
    validation = KeyCheck.run(incoming, table, parents={}).screen()
    # Materialize first: the incoming rows may be read from the quarantine path that is about to be overwritten.
    accepted = materialize(validation.accepted)
    overwrite_table(validation.rejected, f"{quarantine_folder}/{table.name}")
    return accepted


def upsert(
    target: VersionedTable, table: Table, incoming: DataFrame, quarantine_folder: str
) -> DataFrame:
    """Upsert cleaned rows into one stored table, without validating foreign keys.

    Returns the merged table with each row's ``action``: ``inserted``, ``updated``, ``unchanged``, or ``kept`` if
    no valid incoming row matched its key.
    """
    actions = target.upsert(
        quarantine_invalid_keys(incoming, table, quarantine_folder)
    ).select(table.key, "action")
    return target.read().join(actions, table.key, "left").fillna({"action": RETAINED})
