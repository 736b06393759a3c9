"""Cleaning job that turns a raw CSV export into cleaned CSV tables and data quality reports."""

from collections import ChainMap
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from orderloom.cleaning import quality
from orderloom.cleaning.cleaners import CLEANERS
from orderloom.model import TABLES, Table
from orderloom.operators.concurrency import map_concurrently, run_concurrently
from orderloom.sources.csv_files import CsvExport, write_csv, write_id_list
from orderloom.sources.tables import literal_table

_REPORT_COLUMNS = "position int, metric string, row_count bigint"


def cleaned_folder(output_folder: str) -> str:
    """Return the output path for the cleaned tables."""
    return f"{output_folder}/cleaned"


def _write_with_metrics(
    df: DataFrame, write: Callable[[DataFrame], None], *metrics: Column
) -> dict[str, int]:
    """Write the DataFrame and collect metrics in the same pass. Spark counts each write task once, even if retried."""
    if not metrics:
        write(df)
        return {}
    observation = Observation()
    write(df.observe(observation, *metrics))
    return observation.get


def clean_export(export: CsvExport, output_folder: str) -> DataFrame:
    """Clean an export, overwrite the outputs of any previous run, and return the quality report.

    Writes every row of the export to ``cleaned/<table>``. Under ``reports``, writes the ids with ``invalid_emails``,
    the ``orphan_order_items`` and the ``quality`` metrics. All files are parsed before anything is overwritten,
    so a malformed file cannot leave the output with a mix of two exports.
    """
    spark, raw = export.spark, export.read_raw()
    map_concurrently(spark, lambda table: raw[table], TABLES)
    reports_folder = f"{output_folder}/reports"

    def clean_table(table: Table) -> dict[str, int]:
        path = f"{cleaned_folder(output_folder)}/{table.name}"
        metrics = quality.repair_count_aggregates(table)
        return _write_with_metrics(
            raw[table], lambda df: write_csv(CLEANERS[table](df), path), *metrics
        )

    def write_invalid_emails() -> dict[str, int]:
        write = partial(write_id_list, path=f"{reports_folder}/invalid_emails")
        return _write_with_metrics(
            quality.invalid_emails(raw.customers),
            write,
            F.count("*").alias("invalid_emails"),
        )

    def write_orphans() -> dict[str, int]:
        write = partial(write_csv, path=f"{reports_folder}/orphan_order_items")
        orphans_df = quality.orphan_order_items(raw.order_items, raw.orders)
        return _write_with_metrics(
            orphans_df, write, F.count("*").alias("invalid_order_references")
        )

    jobs = [
        write_orphans,
        write_invalid_emails,
        *(partial(clean_table, table) for table in TABLES),
    ]
    counts = ChainMap(*run_concurrently(spark, *jobs))
    report = [
        (position, metric, counts[metric])
        for position, metric in enumerate(quality.QUALITY_METRICS, start=1)
    ]
    write_csv(
        literal_table(spark, report, _REPORT_COLUMNS).coalesce(1),
        f"{reports_folder}/quality",
    )
    return spark.read.csv(f"{reports_folder}/quality", _REPORT_COLUMNS, header=True)
