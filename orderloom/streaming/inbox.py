"""Stream rows from incoming CSV files of any size.

Splitting a CSV file takes several passes, which a streaming query cannot make. A first query therefore only lists new
files and parses them into a Parquet staging table with the batch reader. The job then streams from that table.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from orderloom.model import Table
from orderloom.sources import folders
from orderloom.sources.csv_records import CsvRecordReader, require_valid_records
from orderloom.sources.scratch import short_lived_tables

_FILE_COLUMNS = "path string, modificationTime timestamp, length long, content binary"
_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


@dataclass(frozen=True)
class CsvInbox:
    """A landing folder for a table's CSV files, each with a header row."""

    spark: SparkSession
    folder: str
    table: Table
    files_per_batch: int

    def open(self, job_folder: str) -> tuple[DataStreamWriter, DataFrame]:
        """Return the writer that parses files into ``<job_folder>/parsed`` and the stream of parsed rows."""
        root = f"{job_folder}/parsed/{self.table.name}"
        if folders.exists(
            self.spark, f"{job_folder}/checkpoint"
        ) and not folders.exists(self.spark, root):
            raise ValueError(
                f"Without {root}, the job would count its earlier files again. Give it a new folder."
            )
        folders.create_folder(self.spark, f"{root}/rows")
        options = {"maxFilesPerTrigger": self.files_per_batch}
        files = self.spark.readStream.load(
            self.folder, "binaryFile", _FILE_COLUMNS, **options
        ).select("path")
        parser = files.writeStream.option(
            "checkpointLocation", f"{root}/checkpoint"
        ).foreachBatch(lambda batch, batch_id: self._parse(batch, batch_id, root))
        schema_ddl = ", ".join(f"{name} string" for name in self.table.columns)
        return parser, self.spark.readStream.load(
            f"{root}/rows", "parquet", schema_ddl, **options
        )

    def _parse(self, files: DataFrame, batch_id: int, root: str) -> None:
        """Append a batch's rows to the staging table exactly once.

        A commit marker records the first successful attempt, so a retry only moves that attempt's remaining files.
        """
        marker_path = f"{root}/batches/{batch_id}"
        if not folders.exists(self.spark, marker_path):
            paths = [
                _GLOB_CHARACTER.sub(r"\\\g<0>", path) for (path,) in files.collect()
            ]
            if not paths:
                return
            attempt_folder = f"attempts/{uuid4().hex}"
            with short_lived_tables(self.spark):
                rows = require_valid_records(
                    CsvRecordReader(self.table).read(self.spark, paths)
                )
                rows.select(self.table.columns).write.parquet(
                    f"{root}/{attempt_folder}"
                )
            folders.write_text_file(
                self.spark, temp_path := f"{marker_path}.draft", attempt_folder
            )
            folders.move(self.spark, temp_path, marker_path)

        committed_path = f"{root}/{folders.read_text_file(self.spark, marker_path)}"
        for name in folders.names_in(self.spark, committed_path):
            if name.endswith(".parquet") and not folders.exists(
                self.spark, f"{root}/rows/{name}"
            ):
                folders.move(
                    self.spark, f"{committed_path}/{name}", f"{root}/rows/{name}"
                )
