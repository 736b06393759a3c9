"""A streaming sink table that supports upserts and deletes by key."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.sources import folders
from orderloom.sources.tables import literal_table
from orderloom.sources.versions import VersionedFolder

DELETED = "_deleted"
PART = "_part"

_BATCHES_PER_SNAPSHOT = 16


class KeyedTable(VersionedFolder):
    """A merge-on-read table: each batch writes only changed rows, and reads return the latest row per key.

    A table that keeps growing can be partitioned by ``PART``. Partitions can be read independently, and each is
    compacted into a snapshot after several batches change it. A batch's cost therefore depends only on the partitions
    it touches.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        keys: Sequence[str],
        batches_per_copy: int = _BATCHES_PER_SNAPSHOT,
    ):
        super().__init__(spark, root)
        self.schema = schema
        self.keys = list(keys)
        self.batches_per_copy = batches_per_copy

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self.read_parts().drop(PART)

    def read_parts(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Return the current rows of the given partitions (all by default), including the ``PART`` column."""
        manifest = self._live_folders()
        partition_names = (
            manifest
            if partitions is None
            else [f"part={partition}" for partition in partitions]
        )
        return self._combined(manifest, partition_names).select(
            *self.schema.names, PART
        )

    def apply(
        self,
        batch: DataFrame,
        batch_id: int,
        to_changes: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Commit a batch's changes exactly once. Keys must be unique per partition; ``DELETED`` marks tombstones."""
        latest = self.latest()
        if latest and batch_id <= latest.number:
            # This batch was committed before a restart. It must still run so that Spark saves its state.
            batch.write.format("noop").mode("overwrite").save()
            return

        changes = to_changes(batch).withColumn("_batch", F.lit(batch_id).cast("long"))
        if PART in changes.columns:
            changes = changes.hint("rebalance", PART)
        else:
            changes = changes.withColumn(PART, F.lit(0).cast("long"))
        manifest = self._live_folders()
        with self.new_version(batch_id) as version:
            for partition, folder in self._write(
                changes, f"{version.name}/changes"
            ).items():
                manifest.setdefault(partition, []).append(folder)
            if to_compact := [
                name
                for name, layers in manifest.items()
                if len(layers) > self.batches_per_copy
            ]:
                snapshots = self._write(
                    self._combined(manifest, to_compact).hint("rebalance", PART),
                    f"{version.name}/copy",
                )
                manifest |= {
                    name: [snapshots[name]] if name in snapshots else []
                    for name in to_compact
                }
            folders.write_text_file(
                self.spark, f"{version.path}/live.json", json.dumps(manifest)
            )

    def _write(self, rows: DataFrame, folder: str) -> dict[str, str]:
        """Write one subfolder per partition and return a mapping of partition name to subfolder."""
        path = f"{self.root}/versions/{folder}"
        rows.withColumn("part", F.col(PART)).write.parquet(path, partitionBy="part")
        return {
            name: f"{folder}/{name}"
            for name in folders.names_in(self.spark, path)
            if name.startswith("part=")
        }

    def _live_folders(self) -> dict[str, list[str]]:
        """Load the manifest of each partition's latest snapshot, if any, and subsequent change folders."""
        latest = self.latest()
        return (
            json.loads(folders.read_text_file(self.spark, f"{latest.path}/live.json"))
            if latest
            else {}
        )

    def _combined(
        self, manifest: dict[str, list[str]], partitions: Iterable[str]
    ) -> DataFrame:
        schema = (
            StructType(list(self.schema))
            .add(PART, "long")
            .add("_batch", "long")
            .add(DELETED, "boolean")
        )
        paths = [
            f"{self.root}/versions/{folder}"
            for partition in partitions
            for folder in manifest.get(partition, [])
        ]
        if not paths:
            return literal_table(self.spark, [], schema)
        row_num = F.row_number().over(
            Window.partitionBy(PART, *self.keys).orderBy(F.desc("_batch"))
        )
        latest = (
            self.spark.read.schema(schema)
            .parquet(*paths)
            .withColumn("_age", row_num)
            .filter(F.col("_age") == 1)
        )
        return latest.filter(~F.col(DELETED).eqNullSafe(True)).drop("_age")
