"""Full refreshes of the warehouse, which either reject the load or quarantine rows on key constraint violations."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.model import TABLES, Shop, Table
from orderloom.operators.concurrency import map_concurrently, run_concurrently
from orderloom.operators.keys import LOADED, OUTCOMES, KeyCheck
from orderloom.operators.rows import union_all
from orderloom.sources.csv_files import CsvExport
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import literal_table, overwrite_table
from orderloom.sources.versions import Version
from orderloom.sources.warehouse import Warehouse, quarantine_path

logger = logging.getLogger(__name__)

_SUMMARY_COLUMNS = (
    "table_name string, rows_before bigint, rows_offered bigint, bad_key_rows bigint, bad_link_rows bigint, "
    "violating_rows bigint, loaded boolean, rows_after bigint"
)


def union_table_summaries(summarize: Callable[[Table], DataFrame]) -> DataFrame:
    """Union the summaries of all four tables, with ``table_name`` as the first column."""
    return union_all(
        summarize(table).select(F.lit(table.name).alias("table_name"), "*")
        for table in TABLES
    )


def count_by_value(column: str, values: Sequence[str]) -> list[Column]:
    """Build one conditional count per value of a column, aliased to that value."""
    return [F.count_if(F.col(column) == value).alias(value) for value in values]


def stored_row_counts(warehouse: Warehouse) -> dict[str, int]:
    """Return the current row counts by table name. All are 0 if the warehouse has never been loaded."""
    if warehouse.latest() is None:
        return {table.name: 0 for table in TABLES}
    shop = warehouse.open()
    return dict(
        union_table_summaries(lambda table: shop[table].groupBy().count()).collect()
    )


@dataclass(frozen=True)
class RefreshResult:
    """The result of a full refresh attempt.

    ``failed_constraints`` maps names such as ``orders.customer_id`` to the number of violating rows.
    ``summary`` has one row of counts per table.
    """

    failed_constraints: dict[str, int]
    summary: DataFrame

    @property
    def loaded(self) -> bool:
        return not self.failed_constraints


class _RefreshRejected(Exception):
    """Raised to abort a refresh without publishing the new version."""


def refresh_warehouse(warehouse: Warehouse, incoming: Shop) -> RefreshResult:
    """Replace all four tables atomically, unless an incoming row violates a primary or foreign key constraint.

    The incoming rows are computed once and written to a staged version, which is validated before it is published.
    """
    spark = warehouse.spark
    counts_before = stored_row_counts(warehouse)
    with suppress(_RefreshRejected), warehouse.new_version() as version:
        warehouse.write(version, incoming)
        staged = warehouse.open(version)
        checks = map_concurrently(
            spark,
            lambda table: KeyCheck.run(staged[table], table, staged.parents(table)),
            TABLES,
        )
        violations = map_concurrently(spark, KeyCheck.violations, checks)
        failed = {
            f"{check.table.name}.{column}": count
            for check in checks
            for column, count in check.failed.items()
        }
        if failed:
            logger.warning(
                "The refresh of %s was refused. Rows per failed constraint: %s",
                warehouse.root,
                failed,
            )
            raise _RefreshRejected

    counts_after = counts_before if failed else stored_row_counts(warehouse)
    summary = [
        (
            table.name,
            counts_before[table.name],
            *astuple(counts),
            not failed,
            counts_after[table.name],
        )
        for table, counts in zip(TABLES, violations)
    ]
    return RefreshResult(failed, literal_table(spark, summary, _SUMMARY_COLUMNS))


def load_warehouse(
    spark: SparkSession, cleaned_folder: str, warehouse_folder: str
) -> RefreshResult:
    """Refresh a warehouse from cleaned CSV tables using :func:`refresh_warehouse`.

    If a file cannot be stored losslessly, the load fails with an error naming it and the warehouse is left unchanged.
    """
    return refresh_warehouse(
        Warehouse(spark, warehouse_folder),
        CsvExport(spark, cleaned_folder).read_typed(),
    )


def load_with_quarantine(warehouse: Warehouse, incoming: Shop) -> DataFrame:
    """Overwrite the warehouse with the valid rows, and quarantine invalid rows and the rows that depend on them.

    Returns the ``row_count`` per ``table_name`` and ``outcome``, computed from the written data.
    """

    def load_table(version: Version, table: Table) -> None:
        validation = KeyCheck.run(
            materialize(incoming[table]), table, warehouse.open(version).parents(table)
        ).screen()
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.table(table).write(version, validation.accepted),
            lambda: overwrite_table(
                validation.rejected, quarantine_path(version, table)
            ),
        )

    published_version = warehouse.build_version(load_table)

    def count_outcomes(table: Table) -> DataFrame:
        loaded = warehouse.open(published_version)[table].select(F.lit(LOADED))
        rejected = warehouse.quarantine(table, published_version).select("outcome")
        return rejected.union(loaded).agg(*count_by_value("outcome", OUTCOMES))

    return union_table_summaries(count_outcomes).unpivot(
        "table_name", OUTCOMES, "outcome", "row_count"
    )
