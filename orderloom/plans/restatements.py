"""An audit log of how each merge changed monthly revenue, used to explain restatements."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import month_label
from orderloom.functions.money import (
    line_revenue,
    round_money,
    net_revenue,
    coalesce_zero,
)
from orderloom.model import ORDER_ITEMS, Shop
from orderloom.operators.upserts import INSERTED, UPDATED
from orderloom.plans.changes import get_changed_orders
from orderloom.plans.merging import commit_merge
from orderloom.sources import folders
from orderloom.sources.tables import literal_table
from orderloom.sources.versions import Version, VersionedFolder
from orderloom.sources.warehouse import Warehouse

_CAUSES = ["added", "moved_in", "moved_out", "corrected"]
_AMOUNTS = ["revenue_before", *_CAUSES, "revenue_after"]
_AMOUNT_TYPE = "decimal(38, 6)"
_COLUMNS = "merge_no int, month string, lines bigint, " + ", ".join(
    f"{name} {_AMOUNT_TYPE}" for name in _AMOUNTS
)


def _order_months(shop: Shop) -> DataFrame:
    return shop.orders.select("order_id", month_label("order_date").alias("month"))


def _monthly_totals(shop: Shop, revenue_alias: str) -> DataFrame:
    per_order = shop.order_items.groupBy("order_id").agg(
        F.count("*").alias("lines"), net_revenue().alias("revenue")
    )
    return (
        _order_months(shop)
        .join(per_order, "order_id")
        .groupBy("month")
        .agg(F.sum("lines").alias("lines"), F.sum("revenue").alias(revenue_alias))
    )


def _line_revenue_deltas(before: Shop, after: Shop) -> DataFrame:
    """Return each order line's revenue delta for its current month and, if it left one, its previous month."""

    def select_month_and_revenue(shop: Shop, alias: str) -> DataFrame:
        line_state = F.struct("month", line_revenue().alias("revenue"))
        return shop.order_items.join(_order_months(shop), "order_id").select(
            "item_id", line_state.alias(alias)
        )

    old, new = F.col("old"), F.col("new")
    is_same_month = (
        old.isNotNull() & new.isNotNull() & old["month"].eqNullSafe(new["month"])
    )
    lines = select_month_and_revenue(before, "old").join(
        select_month_and_revenue(after, "new"), "item_id", "full"
    )
    is_new_side = F.col("arrives")
    exploded = lines.withColumn("arrives", F.explode(F.lit([True, False])))
    return exploded.filter(
        F.when(is_new_side, new.isNotNull()).otherwise(old.isNotNull() & ~is_same_month)
    ).select(
        F.when(is_new_side, new["month"]).otherwise(old["month"]).alias("month"),
        F.when(is_same_month, 0).when(is_new_side, 1).otherwise(-1).alias("lines"),
        F.when(old.isNull(), new["revenue"]).alias("added"),
        F.when(is_new_side & old.isNotNull() & ~is_same_month, new["revenue"]).alias(
            "moved_in"
        ),
        F.when(~is_new_side, old["revenue"]).alias("moved_out"),
        F.when(is_same_month, new["revenue"] - old["revenue"]).alias("corrected"),
    )


def _revenue_changes_by_cause(
    warehouse: Warehouse, merge_version: Version
) -> DataFrame:
    """Return a merge's monthly revenue deltas by cause. Inserted lines have no prior state, so they are only summed."""
    before, after = get_changed_orders(warehouse, [merge_version])
    changes = warehouse.table(ORDER_ITEMS).changes(merge_version)
    inserted = changes.filter(F.col("action") == INSERTED)
    updated = changes.filter(F.col("action") == UPDATED).select(ORDER_ITEMS.columns)
    existing_lines = before.order_items.join(
        updated, "item_id", "left_anti"
    ).unionByName(updated)
    added = _monthly_totals(after.replacing(order_items=inserted), "added")
    return _line_revenue_deltas(
        before, after.replacing(order_items=existing_lines)
    ).unionByName(added, allowMissingColumns=True)


class RestatementLog(VersionedFolder):
    """A log stored under the warehouse root. Each merge appends a version numbered to match the warehouse version."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse.spark, f"{warehouse.root}/restatements")
        self.warehouse = warehouse

    def read(self) -> DataFrame:
        """Return revenue before and after, and the change by cause, per ``merge_no`` and ``month`` with order lines.

        ``added`` covers new lines. Lines that changed month count as ``moved_in`` at their new revenue and as
        ``moved_out`` at their old revenue. ``corrected`` is the revenue delta of lines that stayed in the same month.
        """
        return self._stored(self.history()).select(
            "merge_no", "month", *[round_money(name).alias(name) for name in _AMOUNTS]
        )

    def merge_in_turn(self, exports: Iterable[tuple[str, Shop]]) -> DataFrame:
        """Merge and log ``(export_id, cleaned_export)`` pairs in order, and return the log.

        Both the merge and its log entry record the export ID, so a rerun is idempotent and skips completed steps.
        """
        logged_sources = {
            folders.read_text_file(self.spark, f"{version.path}/source")
            for version in self.history()
        }
        occurrences = Counter()
        for export_id, incoming in exports:
            occurrences[export_id] += 1
            if (
                source := f"{export_id} #{occurrences[export_id]}"
            ) not in logged_sources:
                self._log(
                    self._unlogged_merge(source)
                    or commit_merge(self.warehouse, incoming, source),
                    source,
                )
        return self.read()

    def _unlogged_merge(self, source: str) -> Version | None:
        last_logged = latest.number if (latest := self.latest()) else 0
        unlogged = takewhile(
            lambda version: version.number > last_logged, self.warehouse.newest_first()
        )
        return next(
            (
                version
                for version in unlogged
                if self.warehouse.note(version, "source") == source
            ),
            None,
        )

    def _log(self, merge_version: Version, source: str) -> None:
        """Log a merge. Only the changed orders are read, unless its base version is not the last one logged."""
        base = self.warehouse.merged_from(merge_version)
        entries = self.history()
        if entries and entries[-1].number == base.number:
            totals = self._stored(entries[-1:]).selectExpr(
                "month", "lines", "revenue_after AS revenue_before"
            )
        else:
            totals = _monthly_totals(self.warehouse.open(base), "revenue_before")
        restatements = (
            totals.filter(F.col("lines") > 0)
            .unionByName(
                _revenue_changes_by_cause(self.warehouse, merge_version),
                allowMissingColumns=True,
            )
            .groupBy("month")
            .agg(
                *[
                    coalesce_zero(F.sum(name)).alias(name)
                    for name in ("lines", "revenue_before", *_CAUSES)
                ]
            )
            .withColumn(
                "revenue_after",
                F.expr("revenue_before + added + moved_in - moved_out + corrected"),
            )
            .withColumns(
                {"merge_no": F.lit(len(entries) + 1)}
                | {name: F.col(name).cast(_AMOUNT_TYPE) for name in _AMOUNTS}
            )
        )
        with self.new_version(merge_version.number) as version:
            restatements.write.parquet(f"{version.path}/months")
            folders.write_text_file(self.spark, f"{version.path}/source", source)

    def _stored(self, entries: list[Version]) -> DataFrame:
        if not entries:
            return literal_table(self.spark, [], _COLUMNS)
        return self.spark.read.schema(_COLUMNS).parquet(
            *[f"{version.path}/months" for version in entries]
        )
