"""File stream sources and exactly-once append and merge sinks."""

from __future__ import annotations

import inspect
import time
from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass, replace
from functools import wraps

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from orderloom.model import Table
from orderloom.sources.scratch import short_lived_tables
from orderloom.sources.tables import read_table
from orderloom.streaming.inbox import CsvInbox
from orderloom.streaming.keyed_table import KeyedTable

FILES_PER_BATCH = 1_000


def read_raw_stream(
    spark: SparkSession,
    folder: str,
    table: Table,
    files_per_batch: int = FILES_PER_BATCH,
) -> CsvInbox:
    """Return a source that streams a folder's CSV files (with headers) as string columns. Large files are split.

    An invalid header or malformed record fails the stream with the file and line, before any row of its batch is
    stored. Correct the file in place and restart the stream.
    """
    return CsvInbox(spark, folder, table, files_per_batch)


def read_typed_stream(
    spark: SparkSession,
    folder: str,
    table: Table,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream a folder's Parquet files using the table's schema."""
    return (
        spark.readStream.schema(table.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


class _ChainedQuery(StreamingQuery):
    """A streaming query and its upstream queries. If any one terminates, ``awaitTermination`` stops them all."""

    def __init__(self, queries: list[StreamingQuery]):
        super().__init__(queries[-1]._jsq)
        self._queries = queries

    @property
    def isActive(self) -> bool:
        return all(query.isActive for query in self._queries)

    def exception(self) -> StreamingQueryException | None:
        return next(filter(None, (query.exception() for query in self._queries)), None)

    def processAllAvailable(self) -> None:
        for query in self._queries:
            query.processAllAvailable()

    def stop(self) -> None:
        for query in self._queries:
            query.stop()

    def awaitTermination(self, timeout: float | None = None) -> bool:
        start_time = time.monotonic()
        while self.isActive:
            if timeout is not None and time.monotonic() - start_time >= timeout:
                return False
            time.sleep(0.2)
        self.stop()
        for query in self._queries:
            query.awaitTermination()
        return True


@dataclass(frozen=True)
class StreamJob:
    """A stream and its output table. A job recreated with the same folder resumes from its checkpoint."""

    writer: DataStreamWriter
    read: Callable[[], DataFrame]
    parsers: tuple[DataStreamWriter, ...] = ()

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start the job with a processing-time trigger. It runs until stopped."""
        queries = []
        with ExitStack() as on_failure:
            for writer in (*self.parsers, self.writer):
                queries.append(writer.trigger(processingTime=interval).start())
                on_failure.callback(queries[-1].stop)
            on_failure.pop_all()
        return _ChainedQuery(queries) if self.parsers else queries[0]

    def catch_up(self) -> DataFrame:
        """Process all available files in micro-batches and return the output table."""
        for writer in (*self.parsers, self.writer):
            writer.trigger(availableNow=True).start().awaitTermination()
        return self.read()


def reads_inboxes(make_job: Callable[..., StreamJob]) -> Callable[..., StreamJob]:
    """Let a job factory accept :func:`read_raw_stream` sources as streams. Files are parsed into its ``folder``."""

    @wraps(make_job)
    def wrapper(*args, **kwargs) -> StreamJob:
        arguments = inspect.signature(make_job).bind(*args, **kwargs).arguments
        parsers = []
        for name, value in arguments.items():
            if isinstance(value, CsvInbox):
                parser, arguments[name] = value.open(arguments["folder"])
                parsers.append(parser)
        job = make_job(**arguments)
        return replace(job, parsers=(*parsers, *job.parsers))

    return wrapper


@reads_inboxes
def appending(rows: DataFrame, folder: str) -> StreamJob:
    """Build a job that appends a stream's rows to the Parquet table ``<folder>/table``."""
    path = f"{folder}/table"
    writer = rows.writeStream.format("parquet").options(
        path=path, checkpointLocation=f"{folder}/checkpoint"
    )
    return StreamJob(writer, lambda: read_table(rows.sparkSession, path, rows.schema))


def build_merge_job(
    rows: DataFrame,
    table: KeyedTable,
    to_changes: Callable[[DataFrame], DataFrame],
    mode: str = "append",
) -> StreamJob:
    """Build a job that merges each batch's changes into a keyed table, whose folder also holds the checkpoint."""

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        with short_lived_tables(table.spark):
            table.apply(batch, batch_id, to_changes)

    writer = rows.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{table.root}/checkpoint"
    )
    return StreamJob(writer.foreachBatch(merge_batch), table.read)


def build_upsert_job(aggregate: DataFrame, keys: list[str], folder: str) -> StreamJob:
    """Build a job that upserts a streaming aggregate into a keyed table, writing only each batch's changed groups."""
    table = KeyedTable(aggregate.sparkSession, folder, aggregate.schema, keys)
    return build_merge_job(
        aggregate, table, lambda changed_groups: changed_groups, mode="update"
    )
