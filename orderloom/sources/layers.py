"""Versioned merge-on-read tables whose write cost is proportional to the size of the change.

A version stores either a full snapshot of a table, or a delta of changed rows with their previous values. Readers merge
the latest snapshot with the subsequent deltas. When the fraction of replaced rows or the number of deltas exceeds its
threshold, the table is compacted into a new snapshot.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from orderloom.functions.money import coalesce_zero
from orderloom.model import TEXT, build_schema
from orderloom.operators.key_filter import KeyFilter
from orderloom.operators.upserts import INSERTED, UPDATED, with_upsert_action
from orderloom.sources import folders
from orderloom.sources.scratch import BROADCAST_BYTES, estimate_row_bytes
from orderloom.sources.tables import read_table
from orderloom.sources.versions import Version, VersionedFolder

MAX_LAYERS = 100
MAX_REPLACED_SHARE = 0.25


@dataclass
class _LayerManifest:
    """A table's snapshot and delta versions, with the count and total key size of the rows the deltas replaced."""

    copy: str
    copied_rows: int
    changes: list[str] = field(default_factory=list)
    replaced_rows: int = 0
    replaced_key_bytes: int = 0


@dataclass(frozen=True)
class LayeredTable:
    """A table in a versioned folder. Files are sorted by the ``order`` columns so lookups skip most Parquet pages."""

    folder: VersionedFolder
    name: str
    schema: StructType
    keys: list[str]
    order: Sequence[str] = ()

    def read(self, version: Version) -> DataFrame:
        """Read the table as of a version. If the replaced keys are too large to broadcast, shuffle only their rows."""
        manifest = self._layers(version)
        snapshot_df = read_table(
            self.folder.spark,
            self.copy_path(self.folder.named(manifest.copy)),
            self.schema,
        )
        if not manifest.changes:
            return snapshot_df
        changes_df = self.changes(*map(self.folder.named, manifest.changes))
        upserts_df = changes_df.filter(F.col("action").isin(INSERTED, UPDATED)).select(
            *self.schema.names, "layer"
        )
        rows = snapshot_df.withColumn("layer", F.lit(0)).union(upserts_df)
        if manifest.replaced_rows:
            replaced_df = changes_df.filter(F.col("before").isNotNull())
            changed_keys = replaced_df.select(
                F.struct(*self.keys, "layer").alias("new")
            )
            is_stale = [F.col(key) == F.col(f"new.{key}") for key in self.keys] + [
                F.expr("layer < new.layer")
            ]
            if manifest.replaced_key_bytes <= BROADCAST_BYTES:
                rows = rows.join(F.broadcast(changed_keys), is_stale, "left_anti")
            else:
                key_filter = KeyFilter(
                    replaced_df.select(self.keys), manifest.replaced_rows
                )
                rows = key_filter.others(rows).union(
                    key_filter.candidates(rows).join(
                        changed_keys, is_stale, "left_anti"
                    )
                )
        return rows.drop("layer")

    def changes(self, *versions: Version) -> DataFrame:
        """Read the deltas that :meth:`write_changes` wrote for these versions, with the version number as ``layer``."""
        schema = StructType(
            [
                *self.schema,
                *build_schema(action=TEXT, before=self.schema, layer=IntegerType()),
            ]
        )
        return self.folder.spark.read.schema(schema).parquet(
            *map(self.changes_path, versions)
        )

    def write(self, version: Version, rows: DataFrame) -> None:
        """Write a full snapshot of the table."""
        metrics = self._store(
            rows.select(self.schema.names),
            self.copy_path(version),
            F.count("*").alias("rows"),
        )
        self._record(version, _LayerManifest(version.name, metrics["rows"]))

    def write_changes(
        self, version: Version, base_version: Version, changes_df: DataFrame
    ) -> None:
        """Write a delta of rows with unique keys, each with its ``action`` and any previous row as ``before``."""
        replaces_row = F.col("before").isNotNull()
        metrics = self._store(
            changes_df.select(
                *self.schema.names,
                "action",
                "before",
                F.lit(version.number).alias("layer"),
            ),
            self.changes_path(version),
            F.count_if(replaces_row).alias("rows"),
            coalesce_zero(
                F.sum(F.when(replaces_row, estimate_row_bytes(*self.keys)))
            ).alias("key_bytes"),
        )
        manifest = self._layers(base_version)
        manifest.changes.append(version.name)
        manifest.replaced_rows += metrics["rows"]
        manifest.replaced_key_bytes += metrics["key_bytes"]
        self._record(version, manifest)
        if (
            len(manifest.changes) > MAX_LAYERS
            or manifest.replaced_rows > MAX_REPLACED_SHARE * manifest.copied_rows
        ):
            self.write(version, self.read(version))

    def carry_over(self, version: Version, base_version: Version) -> None:
        """Reuse the base version's data files for a version in which the table is unchanged."""
        self._record(version, self._layers(base_version))

    def copy_path(self, version: Version) -> str:
        """Return the path of a version's snapshot, which may not exist."""
        return f"{version.path}/{self.name}"

    def changes_path(self, version: Version) -> str:
        """Return the path of a version's delta, which may not exist."""
        return f"{version.path}/changes/{self.name}"

    def _store(self, rows: DataFrame, path: str, *metrics: Column) -> dict[str, int]:
        observation = Observation()
        sorted_df = rows.sortWithinPartitions(*self.order) if self.order else rows
        sorted_df.observe(observation, *metrics).write.parquet(path, compression="zstd")
        return observation.get

    def _layers(self, version: Version) -> _LayerManifest:
        return _LayerManifest(
            **json.loads(
                folders.read_text_file(
                    self.folder.spark, f"{version.path}/{self.name}.json"
                )
            )
        )

    def _record(self, version: Version, manifest: _LayerManifest) -> None:
        folders.write_text_file(
            self.folder.spark,
            f"{version.path}/{self.name}.json",
            json.dumps(asdict(manifest)),
        )


class VersionedTable(VersionedFolder):
    """A versioned folder containing a single table. The key defaults to the first column."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        keys: Sequence[str] = (),
    ):
        super().__init__(spark, root)
        self.table = LayeredTable(self, "rows", schema, list(keys) or schema.names[:1])

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        return self.table.read(self.current())

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table and return the stored rows. The input may be derived from the current version."""
        with self.new_version() as version:
            self.table.write(version, rows)
        return self.table.read(version)

    def upsert(self, rows: DataFrame) -> DataFrame:
        """Upsert rows with unique keys and return them as stored, with the ``action`` applied to each."""
        base = self.current()
        with self.new_version() as version:
            self.table.write_changes(
                version,
                base,
                with_upsert_action(rows, self.table.read(base), self.table.keys),
            )
        return self.table.changes(version)
