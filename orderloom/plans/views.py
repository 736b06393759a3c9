"""Materialized views that refresh incrementally by recomputing only the orders changed by merges.

Both views are sums over orders, so a refresh subtracts the changed orders' old contributions and adds their new
ones. Each view version has the same number as the warehouse version it reflects, so no merge is applied twice,
even if a refresh is interrupted or rerun.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from orderloom.analyses.sales import daily_region_totals, with_running_revenue
from orderloom.functions.money import coalesce_zero
from orderloom.model import ORDER_ITEMS, ORDERS, TEXT, Shop, Table, build_schema
from orderloom.operators.concurrency import map_concurrently
from orderloom.operators.key_filter import KeyFilter
from orderloom.operators.pairs import PAIR, count_all_pairs
from orderloom.operators.rows import union_all
from orderloom.operators.upserts import DELETED, INSERTED, UPDATED
from orderloom.plans.changes import merges_between, get_changed_orders
from orderloom.sources import folders
from orderloom.sources.layers import LayeredTable
from orderloom.sources.tables import overwrite_table
from orderloom.sources.versions import Version, VersionedFolder
from orderloom.sources.warehouse import Warehouse


def _compute_net_deltas(
    keys: list[str], added: list[DataFrame], removed: DataFrame
) -> DataFrame:
    """Sum the non-key columns of ``added`` per key, and subtract their values in ``removed``."""
    measures = [name for name in removed.columns if name not in keys]
    negated = removed.withColumns({name: -F.col(name) for name in measures})
    return (
        union_all([*added, negated])
        .groupBy(keys)
        .agg(*[F.sum(name).alias(name) for name in measures])
    )


class MaterializedView(VersionedFolder, ABC):
    """Base class for an incrementally maintained view over the ``tables`` of one warehouse."""

    tables: tuple[Table, ...]

    def refresh(self, warehouse: Warehouse, target: Version | None = None) -> Version:
        """Refresh the view to a warehouse version, by default the current one. A full load triggers a rebuild."""
        latest = self.latest()
        target = target or warehouse.current()
        if latest and latest.number == target.number:
            return latest
        if latest and latest.number > target.number:
            raise ValueError(
                f"{self.root} is at version {latest.number}, ahead of {target.path}."
            )

        merges = merges_between(warehouse, latest.number, target) if latest else None
        with self.new_version(target.number) as version:
            if merges:
                self._update(
                    latest, *get_changed_orders(warehouse, merges, self.tables), version
                )
            else:
                self._build(warehouse.open(target), version)
        return version

    @abstractmethod
    def _build(self, shop: Shop, version: Version) -> None:
        """Compute and write the view from the full warehouse."""

    @abstractmethod
    def _update(
        self, old_version: Version, before: Shop, after: Shop, version: Version
    ) -> None:
        """Write a new version incrementally from ``old_version`` and the changed orders' before and after states."""


class RunningRevenueView(MaterializedView):
    """Daily and running net revenue per region, stored with the exact sums needed for incremental updates."""

    tables = (ORDERS, ORDER_ITEMS)

    _KEYS = ["region_code", "order_date"]

    def read(self, version: Version | None = None) -> DataFrame:
        """Return the rows that ``regional_running_revenue`` would compute for that version of the warehouse."""
        return self._stored(version or self.current()).select(
            *self._KEYS, "daily_revenue", "running_total"
        )

    def compared_with(self, old_version: Version) -> DataFrame:
        """Return the current rows with ``old_daily_revenue`` from an earlier version, or null for new rows."""
        key = F.struct(self._KEYS).alias("key")
        old_revenue = self.read(old_version).select(
            key, F.col("daily_revenue").alias("old_daily_revenue")
        )
        return self.read().select("*", key).join(old_revenue, "key", "left").drop("key")

    def _stored(self, version: Version) -> DataFrame:
        return self.spark.read.parquet(version.path)

    def _build(self, shop: Shop, version: Version) -> None:
        overwrite_table(with_running_revenue(daily_region_totals(shop)), version.path)

    def _update(
        self, old_version: Version, before: Shop, after: Shop, version: Version
    ) -> None:
        totals = self._stored(old_version).select(*self._KEYS, "revenue", "orders")
        updated = _compute_net_deltas(
            self._KEYS,
            [totals, daily_region_totals(after)],
            daily_region_totals(before),
        )
        overwrite_table(
            with_running_revenue(updated.filter(F.col("orders") > 0)), version.path
        )


class PairCountView(MaterializedView):
    """The number of ``orders`` containing each product pair. An incremental update writes only the changed pairs."""

    tables = (ORDER_ITEMS,)

    @property
    def _table(self) -> LayeredTable:
        return LayeredTable(
            self,
            "pairs",
            build_schema(**dict.fromkeys(PAIR, TEXT), orders=LongType()),
            PAIR,
        )

    def read(self, version: Version | None = None) -> DataFrame:
        """Return every co-occurring product pair and its order count for that version of the warehouse."""
        return self._table.read(version or self.current())

    def changes_since(self, old_version: Version) -> DataFrame:
        """Return the pairs whose count changed since an earlier version, with ``old_count`` and ``new_count``.

        Uses the stored change records. Full tables are compared only if the view was rebuilt in between.
        """
        newer_versions = list(
            takewhile(lambda version: version != old_version, self.newest_first())
        )
        if newer_versions and all(
            folders.exists(self.spark, self._table.changes_path(version))
            for version in newer_versions
        ):
            changes = self._table.changes(*newer_versions)
            counts = changes.select(
                *PAIR,
                F.col("before.orders").alias("old_count"),
                F.col("orders").alias("new_count"),
            )
            if len(newer_versions) > 1:
                first_and_last_counts = F.min_by("before.orders", "layer"), F.max_by(
                    "orders", "layer"
                )
                counts = (
                    changes.groupBy(PAIR)
                    .agg(*first_and_last_counts)
                    .toDF(*counts.columns)
                )
        else:
            counts = (
                self.read(old_version)
                .toDF(*PAIR, "old_count")
                .join(self.read().toDF(*PAIR, "new_count"), PAIR, "full")
            )
        return counts.fillna(0).filter(F.col("old_count") != F.col("new_count"))

    def _build(self, shop: Shop, version: Version) -> None:
        self._table.write(version, count_all_pairs(shop.order_items))

    def _update(
        self, old_version: Version, before: Shop, after: Shop, version: Version
    ) -> None:
        """Compute pair count deltas and match them to the affected products' stored pairs in a single aggregation."""
        removed, added = map_concurrently(
            self.spark, count_all_pairs, (before.order_items, after.order_items)
        )
        product_filter = KeyFilter.of(
            before.order_items.unionByName(after.order_items)
            .select("product_id")
            .distinct()
        )
        stored_pairs = self.read(old_version).withColumnRenamed("orders", "stored")
        for product_col in PAIR:
            stored_pairs = KeyFilter(
                product_filter.keys.toDF(product_col), product_filter.count
            ).candidates(stored_pairs)

        stored_count = F.col("stored")
        counts = (
            added.union(removed.withColumn("orders", -F.col("orders")))
            .unionByName(stored_pairs, allowMissingColumns=True)
            .groupBy(PAIR)
            .agg(F.sum("orders").alias("shift"), F.max(stored_count).alias("stored"))
            .filter(F.col("shift") != 0)
            .withColumn("orders", coalesce_zero(stored_count) + F.col("shift"))
            .withColumn(
                "before",
                F.when(
                    stored_count.isNotNull(),
                    F.struct(*PAIR, stored_count.alias("orders")),
                ),
            )
        )
        action = (
            F.when(stored_count.isNull(), INSERTED)
            .when(F.col("orders") == 0, DELETED)
            .otherwise(UPDATED)
        )
        self._table.write_changes(
            version, old_version, counts.withColumn("action", action)
        )
