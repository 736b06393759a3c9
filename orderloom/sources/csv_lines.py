"""Parse lines from many CSV files, each with its own column order, into typed rows.

Spark's CSV reader applies one column order to all files and silently repairs invalid quoting. This module parses each
line against its own file's header and flags malformed lines.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.text import empty_to_null
from orderloom.model import Table
from orderloom.sources.csv_files import parse_cell
from orderloom.sources.csv_records import (
    column_positions,
    header_names,
    split_fields,
    unquote_sql,
)
from orderloom.sources.scratch import materialize_lookup_table


def _parse_header_layouts(headers: DataFrame, table: Table) -> DataFrame:
    """Return the field count and the position of each known column for every file with a parseable header."""
    header = empty_to_null(F.regexp_replace("line_text", "\\A\ufeff", ""))
    names = headers.withColumn("header", split_fields(header)).select(
        "file_id", header_names("header").alias("names")
    )
    return names.dropna().select(
        "file_id",
        F.size("names").alias("width"),
        column_positions(table).alias("place"),
    )


def parse_csv_lines(lines: DataFrame, table: Table) -> DataFrame:
    """Parse ``file_id, line_no, line_text`` rows into a table's schema. Line 1 of each file is its header.

    Empty lines are skipped. A line is flagged as ``malformed``, with all values null, if its quoting is invalid, its
    field count differs from the header's, or its file has no parseable header. Headers are joined to the individual
    lines, so a very large file is never collected into a single task.
    """
    lines = lines.withColumn("line_text", F.regexp_replace("line_text", r"\r\z", ""))
    is_header = F.col("line_no") == 1
    records = (
        lines.filter(~is_header & (F.col("line_text") != ""))
        .join(
            materialize_lookup_table(
                _parse_header_layouts(lines.filter(is_header), table)
            ),
            "file_id",
            "left",
        )
        .withColumn("fields", split_fields(F.col("line_text")))
        .withColumn(
            "malformed",
            F.coalesce(F.array_size("fields") != F.col("width"), F.lit(True)),
        )
    )

    def extract_field(name: str) -> Column:
        return F.when(
            ~F.col("malformed"),
            empty_to_null(F.expr(unquote_sql(f"try_element_at(fields, place.{name})"))),
        )

    typed_columns = [
        parse_cell(F.col(field.name), field.dataType).alias(field.name)
        for field in table.schema
    ]
    return records.withColumns(
        {name: extract_field(name) for name in table.columns}
    ).select("file_id", "line_no", *typed_columns, "malformed")
