"""Streaming deduplication state, stored in a table instead of the executors' state stores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.key_filter import KeyFilter
from orderloom.operators.upserts import INSERTED
from orderloom.sources.layers import VersionedTable
from orderloom.sources.tables import literal_table


class DeduplicationStore(VersionedTable):
    """Stores every distinct row received. Each batch writes only previously unseen rows."""

    def add(self, rows: DataFrame, batch_id: int, key_filter: KeyFilter) -> DataFrame:
        """Store a batch's unseen rows and return them, flagged ``is_new``, with existing rows that pass the filter.

        ``key_filter`` must accept every row of the batch. The call is idempotent for a given ``batch_id``.
        """
        columns = self.table.schema.names
        base = next((v for v in self.newest_first() if v.number < batch_id), None)
        stored = (
            key_filter.candidates(self.table.read(base))
            if base
            else literal_table(self.spark, [], self.table.schema)
        )
        existing = stored.withColumn("is_new", F.lit(False))
        if self.latest() == base:
            combined = existing.unionByName(rows.withColumn("is_new", F.lit(True)))
            new_rows = (
                combined.groupBy(columns)
                .agg(F.bool_and("is_new").alias("is_new"))
                .filter("is_new")
            )
            with self.new_version(batch_id) as version:
                if base:
                    change_columns = {
                        "action": F.lit(INSERTED),
                        "before": F.lit(None).cast(self.table.schema),
                    }
                    self.table.write_changes(
                        version, base, new_rows.withColumns(change_columns)
                    )
                else:
                    self.table.write(version, new_rows)
        inserted = self.table.changes(self.current()) if base else self.read()
        return existing.union(inserted.select(*columns, F.lit(True)))
