"""Replay a snapshot's tables through a streaming job to test it on real data."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.draws import RowRandomGenerator
from orderloom.model import Table
from orderloom.operators.concurrency import map_concurrently
from orderloom.sources import snapshot
from orderloom.sources.csv_files import append_csv
from orderloom.sources.scratch import scratch_folder
from orderloom.streaming.runner import StreamJob, read_raw_stream, read_typed_stream


class Replay:
    """Replays a snapshot in several deliveries, assigning each row to exactly one regardless of its date.

    The job processes each delivery in full, stops, and resumes from its checkpoint for the next.
    """

    def __init__(self, spark: SparkSession, snapshot_folder: str, deliveries: int = 3):
        self.spark = spark
        self.snapshot_folder = snapshot_folder
        self.deliveries = deliveries
        self.output_folder = scratch_folder(spark, "stream")
        self._senders: list[Callable[[int], None]] = []

    def raw(self, table: Table) -> DataFrame:
        """Register an export table for replay as CSV files and return its streaming source."""
        rows = snapshot.export(self.spark, self.snapshot_folder)[table]
        inbox = scratch_folder(self.spark, "inbox")
        self._senders.append(
            lambda delivery_id: append_csv(self._delivery(rows, delivery_id), inbox)
        )
        return read_raw_stream(self.spark, inbox, table)

    def typed(self, table: Table) -> DataFrame:
        """Register a warehouse table for replay as Parquet files and return its streaming source."""
        rows = snapshot.warehouse(self.spark, self.snapshot_folder)[table]
        inbox = scratch_folder(self.spark, "inbox")
        self._senders.append(
            lambda delivery_id: self._delivery(rows, delivery_id).write.parquet(
                inbox, mode="append"
            )
        )
        return read_typed_stream(self.spark, inbox, table)

    def run(self, job: StreamJob) -> DataFrame:
        """Run every delivery through a job that reads this replay's streams, and return its final table."""
        for delivery_id in range(1, self.deliveries + 1):
            map_concurrently(self.spark, lambda send: send(delivery_id), self._senders)
            job.catch_up()
        return job.read()

    def _delivery(self, rows: DataFrame, delivery_id: int) -> DataFrame:
        """Select one delivery's rows. Assignment uses the file row index to spread duplicates across deliveries."""
        rng = RowRandomGenerator(seed=0, identity=F.col("_metadata.row_index"))
        return rows.filter(rng.integer("delivery", 1, self.deliveries) == delivery_id)
