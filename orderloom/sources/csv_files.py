"""Lossless reading and writing of CSV files with headers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    StructField,
    TimestampNTZType,
)

from orderloom.functions.dates import parse_date, parse_timestamp
from orderloom.functions.numerals import to_decimal, to_integer
from orderloom.model import TABLES, Shop, Table
from orderloom.operators.concurrency import map_concurrently
from orderloom.sources import folders
from orderloom.sources.csv_records import (
    CsvRecordReader,
    raise_record_error,
    require_valid_records,
)
from orderloom.sources.scratch import materialize

ROWS_PER_FILE = 500_000

UNREADABLE_CELL = "unreadable_cell"

_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def format_as_strings(rows: DataFrame) -> DataFrame:
    """Cast all columns to strings. Timestamps use ``yyyy-MM-dd HH:mm:ss``, plus fractional seconds if nonzero."""
    return rows.select([F.col(name).cast("string") for name in rows.columns])


def parse_cell(raw_value: Column, data_type: DataType) -> Column:
    """Parse a string column as one of the model's data types, returning null for invalid values."""
    match data_type:
        case DecimalType():
            return to_decimal(raw_value, data_type)
        case IntegerType():
            return to_integer(raw_value)
        case DateType():
            return parse_date(raw_value)
        case TimestampNTZType():
            return parse_timestamp(raw_value)
    return raw_value


def _csv_writer(rows: DataFrame, rows_per_file: int) -> DataFrameWriter:
    return format_as_strings(rows).write.options(
        **_WRITE_OPTIONS, maxRecordsPerFile=rows_per_file
    )


def write_csv(rows: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Overwrite ``path`` with UTF-8 CSV files. An empty DataFrame produces a single header-only file."""
    _csv_writer(rows, rows_per_file).csv(path, mode="overwrite")


def append_csv(rows: DataFrame, path: str) -> None:
    """Append CSV files to a folder, in the same format as :func:`write_csv`."""
    _csv_writer(rows, ROWS_PER_FILE).csv(path, mode="append")


def write_id_list(ids: DataFrame, path: str) -> None:
    """Overwrite ``path`` with text files containing one ID per line. Null IDs are written as empty lines."""
    ids.fillna("").write.mode("overwrite").text(path)


def read_raw_csv(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read a table as strings, preserving whitespace and placeholders such as ``NA``. Only empty cells become null.

    Every file must have exactly the table's columns, in any order. A header mismatch, invalid quoting or a wrong field
    count raises an error with the file and line number. The files are parsed once and materialized as a scratch table.
    """
    return materialize(
        require_valid_records(CsvRecordReader(table).read(spark, path)).select(
            table.columns
        )
    )


def read_typed_csv(
    spark: SparkSession, path: str, table: Table, keep_empty_text: bool = False
) -> DataFrame:
    """Read a table with its declared schema, resolving columns from each file's own header.

    Missing non-key columns are null, and an empty file yields an empty table. Quoted empty strings become null unless
    ``keep_empty_text`` is set. A value that cannot be parsed as its type fails the job that evaluates the result, as
    do the invalid records that :func:`read_raw_csv` rejects.
    """

    def parse_field(field: StructField) -> Column:
        raw_value = F.col(field.name)
        parse_error = raise_record_error(
            F.lit(f"{UNREADABLE_CELL} in {field.name}"), raw_value
        )
        return F.coalesce(
            parse_cell(raw_value, field.dataType), F.when(raw_value != "", parse_error)
        ).alias(field.name)

    records = CsvRecordReader(
        table, absent_is_null=True, keep_empty_text=keep_empty_text
    ).read(spark, path)
    return require_valid_records(records).select(
        [parse_field(field) for field in table.schema]
    )


@dataclass(frozen=True)
class CsvExport:
    """A folder containing a CSV export of the four tables.

    Each table is stored either in a subfolder named after it, or in ``.csv`` files prefixed with its name, such as
    ``orders.csv`` or ``orders_2025-11.csv``.
    """

    spark: SparkSession
    folder: str

    def path(self, table: Table) -> str:
        """Return the folder or glob pattern for a table's files."""
        path = f"{self.folder}/{table.name}"
        return path if folders.exists(self.spark, path) else f"{path}*.csv"

    def read_raw(self) -> Shop:
        """Read all tables as strings, for cleaning."""
        return Shop(lambda table: read_raw_csv(self.spark, self.path(table), table))

    def read_typed(self, keep_empty_text: bool = False) -> Shop:
        """Read already cleaned tables with their declared schemas."""
        return Shop(
            lambda table: read_typed_csv(
                self.spark, self.path(table), table, keep_empty_text
            )
        )

    def write(self, shop: Shop, rows_per_file: int = ROWS_PER_FILE) -> None:
        """Overwrite each table's folder."""

        def write_table(table: Table) -> None:
            write_csv(shop[table], f"{self.folder}/{table.name}", rows_per_file)

        map_concurrently(self.spark, write_table, TABLES)

    def fingerprint(self) -> str:
        """Hash the file paths, sizes and modification times to detect changes without opening any file."""
        files = self.spark.read.format("binaryFile").load(
            [self.path(table) for table in TABLES]
        )
        return str(
            files.agg(
                F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
            ).first()[0]
        )
