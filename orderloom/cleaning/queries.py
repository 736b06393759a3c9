"""Cleaning and data quality jobs for the export in a snapshot folder. Output files are written to scratch space."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from orderloom.cleaning import cleaners, drift, quality
from orderloom.model import PRODUCTS
from orderloom.sources import snapshot
from orderloom.sources.csv_files import read_raw_csv, write_csv, write_id_list
from orderloom.sources.csv_lines import parse_csv_lines
from orderloom.sources.scratch import scratch_folder


def _write_csv_copy(rows: DataFrame, name: str) -> DataFrame:
    write_csv(rows, f"{scratch_folder(rows.sparkSession, 'cleaning')}/{name}")
    return rows


def clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Parse order dates, fill missing customer IDs with the placeholder and write a CSV copy."""
    return _write_csv_copy(
        cleaners.clean_orders(snapshot.export(spark, folder).orders), "orders"
    )


def clean_products(spark: SparkSession, folder: str) -> DataFrame:
    """Trim and title-case product names, cast costs to decimals and write a CSV copy."""
    return _write_csv_copy(
        cleaners.clean_products(snapshot.export(spark, folder).products), "products"
    )


def clean_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Trim customer names, parse dates, add the placeholder row and write a CSV copy."""
    return _write_csv_copy(
        cleaners.clean_customers(snapshot.export(spark, folder).customers), "customers"
    )


def clean_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Cast order item measures to numeric types, clamp discounts to [0, 100] and write a CSV copy."""
    return _write_csv_copy(
        cleaners.clean_order_items(snapshot.export(spark, folder).order_items),
        "order_items",
    )


def invalid_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Return the IDs of customers with a missing or malformed email, and write them one per line."""
    ids = quality.invalid_emails(snapshot.export(spark, folder).customers)
    write_id_list(ids, f"{scratch_folder(spark, 'cleaning')}/invalid_emails")
    return ids


def orphan_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw order items with no matching order in the export, and write them as a CSV reject list."""
    raw = snapshot.export(spark, folder)
    return _write_csv_copy(
        quality.orphan_order_items(raw.order_items, raw.orders), "orphan_order_items"
    )


def item_anomaly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count returns, zero quantities and discounts above 100 in the export."""
    return quality.item_anomaly_counts(snapshot.export(spark, folder).order_items)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the eight quality metrics as a dry run, without cleaning or writing data."""
    return quality.quality_report(snapshot.export(spark, folder))


def primary_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the null and duplicate primary keys that would prevent the export from loading."""
    return quality.primary_key_violations(snapshot.export(spark, folder))


def foreign_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the foreign key violations that would prevent the export from loading."""
    return quality.foreign_key_violations(snapshot.export(spark, folder))


def future_orders(
    spark: SparkSession, folder: str, as_of: datetime = datetime(2026, 1, 1)
) -> DataFrame:
    """Return the export's orders dated after ``as_of``."""
    return quality.future_orders(snapshot.export(spark, folder).orders, as_of)


def raw_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each export column: missing, distinct and padded value counts, plus maximum length."""
    return quality.column_profile(snapshot.export(spark, folder))


def export_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute drift in status, region, price and other measures between the cleaned export and the warehouse."""
    return drift.export_drift(
        snapshot.warehouse(spark, folder),
        cleaners.clean_tables(snapshot.export(spark, folder)),
    )


def raw_csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the raw products to CSV and read them back."""
    path = f"{scratch_folder(spark, 'export')}/{PRODUCTS.name}"
    write_csv(snapshot.export(spark, folder).products, path)
    return read_raw_csv(spark, path, PRODUCTS)


def read_typed_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read typed products from CSV files with varying column order, flagging malformed lines."""
    return parse_csv_lines(snapshot.product_csv_lines(spark, folder), PRODUCTS)
