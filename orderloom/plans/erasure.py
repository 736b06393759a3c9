"""Erasure of long-inactive customers' personal data, preserving revenue and referential integrity."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.cleaning.cleaners import add_unknown_customer
from orderloom.functions.dates import day_of
from orderloom.functions.rules import is_anonymous, is_dated
from orderloom.model import CUSTOMERS, ORDERS, UNKNOWN_CUSTOMER, Shop, Table
from orderloom.sources import folders
from orderloom.sources.scratch import materialize_lookup_table, materialize
from orderloom.sources.tables import overwrite_table
from orderloom.sources.versions import Version
from orderloom.sources.warehouse import Warehouse, quarantine_path

_PERSONAL_TABLES = (CUSTOMERS, ORDERS)


@dataclass(frozen=True)
class ErasureResult:
    """The per-customer ``summary``, and the paths of ``earlier_copies`` that the warehouse owner must still delete."""

    summary: DataFrame
    earlier_copies: list[str]


def find_inactive_customers(shop: Shop, cutoff: date) -> DataFrame:
    """Return non-anonymous customers whose registration and orders all predate the cutoff. Unknown dates count as active."""
    active_df = (
        shop.orders.filter(~is_dated() | (day_of("order_date") >= F.lit(cutoff)))
        .select("customer_id")
        .distinct()
    )
    old_accounts_df = shop.customers.filter(
        (F.col("registration_date") < F.lit(cutoff)) & ~is_anonymous()
    )
    return old_accounts_df.join(active_df, "customer_id", "left_anti").select(
        "customer_id"
    )


def _anonymize(df: DataFrame, table: Table, erased_ids_df: DataFrame) -> DataFrame:
    if table is CUSTOMERS:
        return df.join(erased_ids_df, "customer_id", "left_anti")
    if table is ORDERS:
        joined_df = df.join(
            erased_ids_df.withColumn("heir", F.lit(UNKNOWN_CUSTOMER)),
            "customer_id",
            "left",
        )
        return joined_df.withColumn(
            "customer_id", F.coalesce("heir", "customer_id")
        ).select(df.columns)
    return df


def _summarize_erasure(before: Shop, after: Shop) -> DataFrame:
    def count_orders(shop: Shop, label: str) -> DataFrame:
        counts_df = shop.orders.groupBy("customer_id").agg(
            F.count("*").alias(f"orders_{label}")
        )
        return shop.customers.select("customer_id", F.lit(True).alias(label)).join(
            counts_df, "customer_id", "full"
        )

    action = (
        F.when(F.col("after").isNull(), "erased")
        .when(F.col("before").isNull(), "added")
        .otherwise("kept")
    )
    joined_df = count_orders(before, "before").join(
        count_orders(after, "after"), "customer_id", "full"
    )
    customers_df = joined_df.filter(F.col("before") | F.col("after"))
    return customers_df.select(
        "customer_id", action.alias("action"), "orders_before", "orders_after"
    ).fillna(0)


def _personal_data_paths(warehouse: Warehouse, version: Version) -> list[str]:
    """Return a version's marker, which must be deleted first, and its folders that may contain personal data."""
    paths = [warehouse.marker(version)]
    for table in _PERSONAL_TABLES:
        stored_table = warehouse.table(table)
        paths += [
            stored_table.copy_path(version),
            stored_table.changes_path(version),
            quarantine_path(version, table),
        ]
    return [path for path in paths if folders.exists(warehouse.spark, path)]


def erase_inactive_customers(warehouse: Warehouse, cutoff: date) -> ErasureResult:
    """Publish a version without the customers returned by :func:`find_inactive_customers`.

    Their orders are reassigned to the placeholder customer. Quarantined rows are anonymized the same way, and products
    and order items reuse their existing files. The summary gives each customer's ``action`` (``erased``, ``kept``, or
    ``added`` for a new placeholder), ``orders_before`` and ``orders_after``.

    Earlier versions, published or not, still contain the erased rows. This library only deletes what it wrote in the
    same run, so it returns the paths of all other copies. The erasure is complete once they are deleted in that order.
    """
    base_version = warehouse.current()
    before = warehouse.open(base_version)
    erased_ids_df = materialize_lookup_table(find_inactive_customers(before, cutoff))
    with_placeholder = before.replacing(
        customers=add_unknown_customer(before.customers)
    )

    def write_table(version: Version, table: Table) -> None:
        if table in _PERSONAL_TABLES:
            warehouse.table(table).write(
                version, _anonymize(with_placeholder[table], table, erased_ids_df)
            )
        else:
            warehouse.table(table).carry_over(version, base_version)
        overwrite_table(
            _anonymize(warehouse.quarantine(table, base_version), table, erased_ids_df),
            quarantine_path(version, table),
        )

    published_version = warehouse.build_version(write_table)
    summary_df = materialize(
        _summarize_erasure(before, warehouse.open(published_version))
    )
    earlier_versions = [
        version for version in warehouse.written() if version != published_version
    ]
    paths_to_delete = [
        path
        for version in earlier_versions
        for path in _personal_data_paths(warehouse, version)
    ]
    return ErasureResult(
        summary_df,
        [path for path in paths_to_delete if not warehouse.remove_if_own(path)],
    )
