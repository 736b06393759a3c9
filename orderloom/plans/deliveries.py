"""Ingestion of third-party CSV files into a single table. Each file is loaded or rejected in full."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.model import Table
from orderloom.operators.concurrency import run_concurrently
from orderloom.operators.keys import find_invalid_keys
from orderloom.sources.csv_files import UNREADABLE_CELL, parse_cell
from orderloom.sources.csv_records import BAD_HEADER, MALFORMED, CsvRecordReader
from orderloom.sources.scratch import materialize_lookup_table, materialize
from orderloom.sources.tables import overwrite_table

INVALID_KEY = "bad_key"
LOADED = "loaded"

# Possible outcomes for a file, in order of precedence. A file gets the first that applies to any of its records.
OUTCOMES = [BAD_HEADER, MALFORMED, UNREADABLE_CELL, INVALID_KEY, LOADED]


def _cast_records(records_df: DataFrame, table: Table) -> DataFrame:
    typed_columns = [
        parse_cell(F.col(field.name), field.dataType).alias(field.name)
        for field in table.schema
    ]
    cast_failures = [
        F.col(name).isNotNull() & F.col(f"typed.{name}").isNull()
        for name in table.columns
    ]
    cast_error = F.when(
        (F.col("line_no") > 1) & F.greatest(*cast_failures), UNREADABLE_CELL
    )
    return records_df.withColumn("typed", F.struct(*typed_columns)).select(
        "file",
        "line_no",
        "detail",
        "typed.*",
        F.coalesce("fault", cast_error, F.lit(LOADED)).alias("outcome"),
    )


def _first_error_per_file(records_df: DataFrame) -> DataFrame:
    precedence = F.array_position(F.lit(OUTCOMES), F.col("outcome"))
    first_error = F.min(F.struct(precedence, "outcome", "line_no", "detail")).alias(
        "first"
    )
    return (
        records_df.groupBy("file")
        .agg(first_error)
        .select("file", "first.outcome", "first.line_no", "first.detail")
    )


def load_deliveries(
    spark: SparkSession, input_folder: str, output_folder: str, table: Table
) -> DataFrame:
    """Load every file that can be stored without data loss, and return each ``file`` with its ``outcome``.

    A file is rejected if its header is unreadable, lacks the key or has an unknown column; if its quoting or field
    count is invalid; if a value cannot be cast to its column's type; or if a key is null, or duplicated within or
    across the files that pass the other checks. ``line_no`` and ``detail`` then describe the first such error.

    Overwrites ``<output_folder>/<table>``, which includes a source ``file`` column, and the ``rejected_<table>`` report.
    """
    reader = CsvRecordReader(table, absent_is_null=True, last_repeat_wins=True)
    records_df = materialize(_cast_records(reader.read(spark, input_folder), table))
    is_rejected = F.col("outcome") != LOADED

    def get_accepted_rows(outcomes_df: DataFrame) -> DataFrame:
        return records_df.filter(F.col("line_no") > 1).join(
            outcomes_df.filter(is_rejected), "file", "left_anti"
        )

    parse_outcomes_df = materialize_lookup_table(
        _first_error_per_file(records_df.filter(is_rejected | (F.col("line_no") == 1)))
    )
    parsed_df = get_accepted_rows(parse_outcomes_df)
    invalid_keys_df = parsed_df.join(
        materialize_lookup_table(find_invalid_keys(parsed_df, table.key)),
        F.col(table.key).eqNullSafe(F.col("key_value")),
    )
    key_errors_df = invalid_keys_df.withColumn("outcome", F.lit(INVALID_KEY)).select(
        parse_outcomes_df.columns
    )
    outcomes_df = materialize_lookup_table(
        _first_error_per_file(parse_outcomes_df.union(key_errors_df)).withColumns(
            {name: F.when(is_rejected, F.col(name)) for name in ("line_no", "detail")}
        )
    )
    run_concurrently(
        spark,
        lambda: overwrite_table(
            get_accepted_rows(outcomes_df).select(*table.columns, "file"),
            f"{output_folder}/{table.name}",
        ),
        lambda: overwrite_table(
            outcomes_df.filter(is_rejected), f"{output_folder}/rejected_{table.name}"
        ),
    )
    return outcomes_df
