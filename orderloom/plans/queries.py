"""Entry points for running the batch jobs against a snapshot folder.

Each stages the snapshot's tables in the job's production input format, either CSV files or a stored warehouse,
and runs the job on them. All output is written to scratch space.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.analyses.periods import Period
from orderloom.cleaning.cleaners import clean_tables
from orderloom.functions.money import coalesce_zero
from orderloom.model import CUSTOMERS, ORDERS, PRODUCTS, Shop, Table
from orderloom.operators.concurrency import run_concurrently
from orderloom.plans import (
    cleaning,
    deliveries,
    end_to_end,
    erasure,
    loading,
    merging,
    publishing,
)
from orderloom.plans.product_history import ProductHistory
from orderloom.plans.restatements import RestatementLog
from orderloom.plans.views import MaterializedView, PairCountView, RunningRevenueView
from orderloom.sources import snapshot
from orderloom.sources.csv_files import ROWS_PER_FILE, CsvExport
from orderloom.sources.layers import VersionedTable
from orderloom.sources.scratch import scratch_folder
from orderloom.sources.versions import Version
from orderloom.sources.warehouse import Warehouse

NOVEMBER_2025 = Period("monthly", date(2025, 11, 1), date(2025, 11, 30))

UNITS_BY_CUSTOMER_TYPE = """
    SELECT customer_type, category, count(*) AS line_count, sum(quantity) AS net_units
    FROM order_items
    JOIN orders USING (order_id)
    JOIN customers USING (customer_id)
    JOIN products USING (product_id)
    WHERE status = :status AND order_date >= :since
    GROUP BY customer_type, category
"""
DELIVERED_SINCE_2024 = {"status": "DELIVERED", "since": date(2024, 1, 1)}

_EXPORTS = ("raw", "raw2")
_ROWS_PER_SMALL_FILE = 50_000


def _write_csv_export(spark: SparkSession, shop: Shop) -> CsvExport:
    """Write the tables as CSV. If the input has few partitions, use small files so all cores can read in parallel."""
    has_enough_partitions = (
        shop.order_items.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    )
    export = CsvExport(spark, scratch_folder(spark, "export"))
    export.write(shop, ROWS_PER_FILE if has_enough_partitions else _ROWS_PER_SMALL_FILE)
    return export


def _create_populated_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    warehouse = Warehouse(spark, scratch_folder(spark, "warehouse"))
    warehouse.replace(snapshot.warehouse(spark, folder))
    return warehouse


def _cleaned_export(spark: SparkSession, folder: str, name: str = _EXPORTS[0]) -> Shop:
    return clean_tables(snapshot.export(spark, folder, name))


def clean_export(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the CSV export, write the result as CSV, and return the eight data quality counters."""
    return cleaning.clean_export(
        _write_csv_export(spark, snapshot.export(spark, folder)),
        scratch_folder(spark, "output"),
    )


def load_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Load the typed tables from CSV files into an empty warehouse, enforcing key constraints."""
    export = _write_csv_export(spark, snapshot.warehouse(spark, folder))
    summary = loading.load_warehouse(
        spark, export.folder, scratch_folder(spark, "warehouse")
    ).summary
    return summary.drop("rows_before", "violating_rows").withColumnRenamed(
        "rows_after", "rows_stored"
    )


def load_csv_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Load the snapshot's product files, accepting or rejecting each in full, and return the outcome per file."""
    lines = snapshot.product_csv_lines(spark, folder)
    input_folder = f"{scratch_folder(spark, 'inbox')}/files"
    output_folder = scratch_folder(spark, "output")
    sorted_lines = lines.repartition("file_id").sortWithinPartitions(
        "file_id", "line_no"
    )
    sorted_lines.select("file_id", "line_text").write.partitionBy("file_id").text(
        input_folder
    )
    file_outcomes = deliveries.load_deliveries(
        spark, input_folder, output_folder, PRODUCTS
    )

    by_file = spark.read.parquet(f"{output_folder}/{PRODUCTS.name}").groupBy("file")
    file_id = F.regexp_extract("file", r"/file_id=(-?\d+)/[^/]*$", 1).cast("long")
    staged_line_no = F.row_number().over(
        Window.partitionBy("file_id").orderBy("line_no")
    )
    line_numbers = lines.select(
        "file_id",
        F.col("line_no").alias("bad_line_no"),
        staged_line_no.alias("line_no"),
    )
    return (
        file_outcomes.join(
            by_file.agg(F.count("*").alias("rows"), F.sum("cost_price").alias("cost")),
            "file",
            "left",
        )
        .withColumn("file_id", file_id)
        .join(line_numbers, ["file_id", "line_no"], "left")
        .withColumns(
            {"rows_stored": coalesce_zero("rows"), "cost_total": coalesce_zero("cost")}
        )
        .select("file_id", "outcome", "bad_line_no", "rows_stored", "cost_total")
    )


def refresh_warehouse_guarded(spark: SparkSession, folder: str) -> DataFrame:
    """Run a full refresh from the cleaned export, rejecting it on any key constraint violation."""
    summary = loading.refresh_warehouse(
        _create_populated_warehouse(spark, folder), _cleaned_export(spark, folder)
    ).summary
    outcome = F.when(F.col("loaded"), "replaced").otherwise("refused").alias("outcome")
    return summary.select(
        "table_name",
        "rows_before",
        "rows_offered",
        "violating_rows",
        outcome,
        "rows_after",
    )


def load_warehouse_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Load the cleaned export into an empty warehouse, quarantining rows that violate key constraints."""
    warehouse = Warehouse(spark, scratch_folder(spark, "warehouse"))
    return loading.load_with_quarantine(warehouse, _cleaned_export(spark, folder))


def publish_analyses(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the sixteen standard analyses, and return their row counts."""
    return publishing.publish_analyses(
        snapshot.warehouse(spark, folder), scratch_folder(spark, "analyses")
    )


def export_to_report(
    spark: SparkSession, folder: str, period: Period = NOVEMBER_2025
) -> DataFrame:
    """Run the end-to-end pipeline on the export's CSV files, and return the period's metrics."""
    export = _write_csv_export(spark, snapshot.export(spark, folder))
    output_folder = scratch_folder(spark, "output")
    return end_to_end.export_to_report(
        export, f"{output_folder}/warehouse", output_folder, period
    )


def warehouse_sql(
    spark: SparkSession,
    folder: str,
    statement: str = UNITS_BY_CUSTOMER_TYPE,
    parameters: Mapping[str, object] = DELIVERED_SINCE_2024,
) -> DataFrame:
    """Run a parameterized SQL statement on the stored warehouse. Defaults to units by customer type."""
    return snapshot.warehouse(spark, folder).sql(statement, parameters)


def _upsert(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    target = VersionedTable(spark, scratch_folder(spark, table.name), table.schema)
    target.replace(snapshot.warehouse(spark, folder)[table])
    return merging.upsert(
        target,
        table,
        _cleaned_export(spark, folder)[table],
        scratch_folder(spark, "quarantine"),
    )


def upsert_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the export's orders, and return the merged table with each row's ``action``."""
    return _upsert(spark, folder, ORDERS)


def upsert_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the export's customers, and return the merged table with each row's ``action``."""
    return _upsert(spark, folder, CUSTOMERS)


def product_history(
    spark: SparkSession, folder: str, effective: date = date(2026, 1, 1)
) -> DataFrame:
    """Return the SCD Type 2 product history after applying the export's products on the effective date."""
    history = ProductHistory(spark, scratch_folder(spark, "product_history"))
    history.start(snapshot.warehouse(spark, folder).products)
    return history.extend(_cleaned_export(spark, folder).products, effective)


def merge_export(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the whole export into the warehouse, and return the counts per table."""
    return merging.merge_export(
        _create_populated_warehouse(spark, folder), _cleaned_export(spark, folder)
    )


def retry_quarantined_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Merge both exports, and return the retry outcome of each orphan row from the first."""
    warehouse = _create_populated_warehouse(spark, folder)
    first_export, second_export = (
        _cleaned_export(spark, folder, name) for name in _EXPORTS
    )
    merging.commit_merge(warehouse, first_export)
    return merging.retry_quarantined_rows(warehouse, second_export)


def revenue_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Merge both exports in order, and return each merge's monthly revenue changes by cause."""
    log = RestatementLog(_create_populated_warehouse(spark, folder))
    return log.merge_in_turn(
        (name, _cleaned_export(spark, folder, name)) for name in _EXPORTS
    )


def erase_inactive_customers(
    spark: SparkSession, folder: str, cutoff: date = date(2024, 1, 1)
) -> DataFrame:
    """Erase customers who have been inactive since before the cutoff, and return the outcome per customer."""
    return erasure.erase_inactive_customers(
        _create_populated_warehouse(spark, folder), cutoff
    ).summary


def _merge_and_update_view(
    spark: SparkSession, folder: str, view: MaterializedView
) -> Version:
    """Build a view, merge the export and refresh the view. Returns the view's pre-merge version."""
    warehouse = _create_populated_warehouse(spark, folder)
    base = warehouse.current()
    old_view_version, _ = run_concurrently(
        spark,
        lambda: view.refresh(warehouse, base),
        lambda: merging.commit_merge(warehouse, _cleaned_export(spark, folder)),
    )
    view.refresh(warehouse)
    return old_view_version


def incremental_running_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily and running revenue per region after merging the export, with each day's previous revenue."""
    view = RunningRevenueView(spark, scratch_folder(spark, "running_revenue"))
    return view.compared_with(_merge_and_update_view(spark, folder, view))


def incremental_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the old and new values of the product pair counts changed by the export."""
    view = PairCountView(spark, scratch_folder(spark, "pair_counts"))
    return view.changes_since(_merge_and_update_view(spark, folder, view))
