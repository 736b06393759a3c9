"""Warehouse storage: four typed Parquet tables that are published together atomically.

A version's folder contains the full tables, or only their deltas after a merge. Rows rejected while building the
version are stored under ``quarantine``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from orderloom.model import (
    TABLES_BY_DEPENDENCY_LEVEL,
    ORDERS,
    TABLES,
    TEXT,
    Shop,
    Table,
)
from orderloom.operators.concurrency import map_concurrently
from orderloom.sources import folders
from orderloom.sources.layers import LayeredTable
from orderloom.sources.tables import literal_table, read_table, overwrite_table
from orderloom.sources.versions import Version, VersionedFolder


def quarantine_path(version: Version, table: Table) -> str:
    """Return the path of a table's rejected rows in a version."""
    return f"{version.path}/quarantine/{table.name}"


class Warehouse(VersionedFolder):
    """Versioned storage for the shop's tables. Optional version arguments default to the current version."""

    def table(self, table: Table) -> LayeredTable:
        """Return a table's layered storage. Orders and line items are sorted by order ID for fast point lookups."""
        sort_columns = [ORDERS.key] if ORDERS.key in table.columns else []
        return LayeredTable(self, table.name, table.schema, [table.key], sort_columns)

    def open(self, version: Version | None = None) -> Shop:
        """Read the four tables with their declared schemas."""
        version = version or self.current()
        return Shop(lambda table: self.table(table).read(version))

    def quarantine(self, table: Table, version: Version | None = None) -> DataFrame:
        """Read the rows quarantined by a load or merge, with their ``outcome``."""
        path = quarantine_path(version or self.current(), table)
        schema = StructType(list(table.schema)).add("outcome", TEXT)
        if not folders.exists(self.spark, path):
            return literal_table(self.spark, [], schema)
        return read_table(self.spark, path, schema)

    def note(self, version: Version, name: str) -> str | None:
        """Read a metadata value passed to :meth:`build_version`, or return None if it was not set."""
        return folders.read_text_file(self.spark, f"{version.path}/{name}")

    def merged_from(self, version: Version) -> Version | None:
        """Return a merge's base version, or None after a full load or if the base is no longer published."""
        name = self.note(version, "merged_from")
        return (
            self.named(name)
            if name and folders.exists(self.spark, self.marker(self.named(name)))
            else None
        )

    def build_version(
        self, write_table: Callable[[Version, Table], object], **metadata: str
    ) -> Version:
        """Call ``write_table`` for each table in dependency order, then publish all four atomically."""
        with self.new_version() as version:
            for tables in TABLES_BY_DEPENDENCY_LEVEL:
                map_concurrently(
                    self.spark, lambda table: write_table(version, table), tables
                )
            for name, text in metadata.items():
                folders.write_text_file(self.spark, f"{version.path}/{name}", text)
        return version

    def write(self, version: Version, shop: Shop) -> None:
        """Write full snapshots of all tables to an unpublished version."""
        map_concurrently(
            self.spark,
            lambda table: self.table(table).write(version, shop[table]),
            TABLES,
        )

    def replace(self, shop: Shop) -> Version:
        """Publish the tables as a new version. Keys are not validated here; the load jobs validate them first."""
        with self.new_version() as version:
            self.write(version, shop)
        return version

    def compact(self) -> Version:
        """Rewrite the current tables and quarantine as a new version that references no earlier files."""
        base_version = self.current()

        def copy_table(version: Version, table: Table) -> None:
            self.table(table).write(version, self.open(base_version)[table])
            overwrite_table(
                self.quarantine(table, base_version), quarantine_path(version, table)
            )

        return self.build_version(copy_table)
