"""Commands to generate, inspect, clean and load exports."""

import sys
from argparse import Namespace
from datetime import date, datetime, time

from pyspark.sql import SparkSession

from orderloom.cleaning import quality
from orderloom.cleaning.cleaners import clean_tables
from orderloom.cleaning.drift import export_drift
from orderloom.cli.parsing import (
    Commands,
    add_date_argument,
    add_period_arguments,
    show,
)
from orderloom.model import TABLES, Shop
from orderloom.plans.cleaning import clean_export
from orderloom.plans.deliveries import load_deliveries
from orderloom.plans.end_to_end import export_to_report
from orderloom.plans.erasure import erase_inactive_customers
from orderloom.plans.loading import load_with_quarantine, refresh_warehouse
from orderloom.plans.merging import merge_export, retry_quarantined_rows
from orderloom.plans.product_history import ProductHistory
from orderloom.plans.restatements import RestatementLog
from orderloom.sources.csv_files import CsvExport
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import overwrite_table
from orderloom.sources.warehouse import Warehouse
from orderloom.synthetic.defects import inject_defects
from orderloom.synthetic.generators import synthetic_shop


def _open_export(spark: SparkSession, args: Namespace) -> CsvExport:
    return CsvExport(spark, args.export)


def _load_cleaned_export(spark: SparkSession, args: Namespace) -> Shop:
    return clean_tables(_open_export(spark, args).read_raw())


def generate(spark: SparkSession, args: Namespace) -> None:
    """Write a synthetic export of any size."""
    shop = synthetic_shop(
        spark, args.customers, args.products, args.orders, args.seed, args.as_of
    )
    if args.dirty:
        dirty = inject_defects(shop, args.seed)
        shop = dirty.tables
        show(dirty.counts)
    CsvExport(spark, args.output).write(shop)


def check(spark: SparkSession, args: Namespace) -> None:
    """Show a raw export's column profile and data quality issues, with counts and sample rows."""
    raw = _open_export(spark, args).read_raw()
    reports = {
        "columns": quality.column_profile(raw),
        "defects": quality.quality_report(raw),
        "null_and_repeated_keys": quality.primary_key_violations(raw),
        "broken_links": quality.foreign_key_violations(raw),
        "future_orders": quality.future_orders(
            raw.orders, datetime.combine(args.as_of, time.max)
        ),
    }
    for name, report_df in reports.items():
        materialized_df = (
            overwrite_table(report_df, f"{args.output}/{name}")
            if args.output
            else materialize(report_df)
        )
        print(f"{name}: {materialized_df.count()} rows")
        show(materialized_df)


def drift(spark: SparkSession, args: Namespace) -> None:
    """Show distribution drift between a raw export and the warehouse."""
    show(
        export_drift(
            Warehouse(spark, args.warehouse).open(), _load_cleaned_export(spark, args)
        )
    )


def clean(spark: SparkSession, args: Namespace) -> None:
    """Clean a raw export and report its data quality issues."""
    show(clean_export(_open_export(spark, args), args.output))


def load(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the warehouse with a cleaned export, enforcing key constraints."""
    warehouse = Warehouse(spark, args.warehouse)
    incoming = _open_export(spark, args).read_typed()
    if args.quarantine:
        show(load_with_quarantine(warehouse, incoming))
        return
    result = refresh_warehouse(warehouse, incoming)
    show(result.summary)
    if not result.loaded:
        sys.exit(
            f"Nothing was loaded. Rows per failed constraint: {result.failed_constraints}"
        )


def load_files(spark: SparkSession, args: Namespace) -> None:
    """Load third-party CSV files into one table, rejecting any file that cannot be stored losslessly."""
    table = next(table for table in TABLES if table.name == args.table)
    show(
        load_deliveries(spark, args.deliveries, args.output, table)
        .groupBy("outcome")
        .count()
    )


def merge(spark: SparkSession, args: Namespace) -> None:
    """Clean a raw export and merge it into the warehouse."""
    show(
        merge_export(
            Warehouse(spark, args.warehouse), _load_cleaned_export(spark, args)
        )
    )


def retry(spark: SparkSession, args: Namespace) -> None:
    """Merge a raw export and retry quarantined rows, whose missing parent rows it may contain."""
    outcomes_df = retry_quarantined_rows(
        Warehouse(spark, args.warehouse), _load_cleaned_export(spark, args)
    )
    show(outcomes_df.groupBy("table_name", "outcome", "missing_link").count())


def restate(spark: SparkSession, args: Namespace) -> None:
    """Merge raw exports sequentially and log how each one changes monthly revenue."""
    exports = [CsvExport(spark, folder) for folder in args.exports]
    batches = (
        (export.fingerprint(), clean_tables(export.read_raw())) for export in exports
    )
    log = RestatementLog(Warehouse(spark, args.warehouse)).merge_in_turn(batches)
    show(log.orderBy("merge_no", "month"), log.count())


def erase(spark: SparkSession, args: Namespace) -> None:
    """Erase customers who registered and last ordered before the cutoff, and list the older copies to delete."""
    erasure = erase_inactive_customers(Warehouse(spark, args.warehouse), args.cutoff)
    show(erasure.summary.groupBy("action").count())
    if erasure.earlier_copies:
        sys.exit(
            "\n".join(
                [
                    "The erasure is complete only once you remove these, in order:",
                    *erasure.earlier_copies,
                ]
            )
        )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the warehouse into a full snapshot that does not depend on earlier versions."""
    print(Warehouse(spark, args.warehouse).compact().path)


def track_products(spark: SparkSession, args: Namespace) -> None:
    """Add a raw export's products to the effective-dated history, initializing it from the warehouse if needed."""
    history = ProductHistory(spark, args.output)
    if history.latest() is None:
        history.start(Warehouse(spark, args.warehouse).open().products)
    show(
        history.extend(_load_cleaned_export(spark, args).products, args.effective)
        .groupBy("valid_from", "valid_to")
        .count()
    )


def run(spark: SparkSession, args: Namespace) -> None:
    """Run the full pipeline (clean, load, publish and report), resuming any interrupted run."""
    show(
        export_to_report(
            _open_export(spark, args), args.warehouse, args.output, args.period
        )
    )


def add_commands(commands: Commands) -> None:
    """Register this module's subcommands and their arguments."""
    parser = commands.add(generate, "output")
    for table, count in (("customers", 500), ("products", 500), ("orders", 800)):
        parser.add_argument(
            f"--{table}",
            type=int,
            default=count,
            help=f"number of {table} (default: {count})",
        )
    parser.add_argument(
        "--seed", type=int, default=42, help="equal seeds give equal rows"
    )
    parser.add_argument(
        "--dirty", action="store_true", help="damage exact shares of the rows"
    )
    add_date_argument(parser, "--as-of", "day that the history leads up to")

    parser = commands.add(check, "export")
    add_date_argument(parser, "--as-of", "last day that an order can have")
    parser.add_argument("--output", help="folder to store the whole lists in")

    commands.add(drift, "export", "warehouse")
    commands.add(clean, "export", "output")

    parser = commands.add(load, "export", "warehouse")
    parser.add_argument(
        "--quarantine",
        action="store_true",
        help="set bad rows aside instead of refusing the load",
    )

    commands.add(load_files, "deliveries", "output").add_argument(
        "table", choices=[table.name for table in TABLES]
    )

    commands.add(merge, "export", "warehouse")
    commands.add(retry, "export", "warehouse")
    commands.add(restate, "warehouse").add_argument(
        "exports", nargs="*", help="folders of raw exports, oldest first"
    )
    commands.add(erase, "warehouse").add_argument(
        "cutoff", type=date.fromisoformat, help="the day, as yyyy-MM-dd"
    )
    commands.add(compact, "warehouse")

    add_date_argument(
        commands.add(track_products, "export", "warehouse", "output"),
        "--effective",
        "first day of the changes",
    )
    add_period_arguments(commands.add(run, "export", "warehouse", "output"))
