"""Generate test exports based on a snapshot folder's warehouse. Files are written to scratch space."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators.concurrency import run_concurrently
from orderloom.sources import snapshot
from orderloom.sources.csv_files import CsvExport
from orderloom.sources.scratch import scratch_folder
from orderloom.synthetic import defects, generators


def synthetic_export(
    spark: SparkSession, folder: str, seed: int = 42, as_of: date = date(2026, 1, 1)
) -> DataFrame:
    """Write a valid synthetic export sized to match the warehouse, and return its lines with their order columns."""
    source = snapshot.warehouse(spark, folder)
    num_customers, num_products, num_orders = run_concurrently(
        spark, source.customers.count, source.products.count, source.orders.count
    )
    shop = generators.synthetic_shop(
        spark, num_customers, num_products, num_orders, seed, as_of
    )
    CsvExport(spark, scratch_folder(spark, "export")).write(shop)
    return generators.synthetic_order_items(shop.orders, num_products, seed)


def inject_defects(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Export a copy of the warehouse with injected defects, and return the row count per defect."""
    dirty_export = defects.inject_defects(snapshot.warehouse(spark, folder), seed)
    CsvExport(spark, scratch_folder(spark, "export")).write(dirty_export.tables)
    return dirty_export.counts
