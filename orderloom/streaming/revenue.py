"""Streaming revenue aggregations that require a join. Each batch's exact sums are added to the stored totals."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.cleaning.cleaners import clean_order_items, clean_orders
from orderloom.functions.dates import day_of
from orderloom.functions.money import round_money, net_revenue
from orderloom.functions.rules import purchased_units, return_rate, returned_units
from orderloom.operators.key_filter import KeyFilter
from orderloom.sources import folders
from orderloom.sources.scratch import materialize
from orderloom.sources.versions import VersionedFolder
from orderloom.streaming.keyed_table import KeyedTable
from orderloom.streaming.runner import StreamJob, build_merge_job, reads_inboxes
from orderloom.streaming.seen_rows import DeduplicationStore


def _build_accumulation_job(
    rows: DataFrame,
    to_increments: Callable[[DataFrame], DataFrame],
    schema_ddl: str,
    keys: list[str],
    folder: str,
) -> StreamJob:
    """Build a job that adds each batch's increments to running totals in a keyed table."""
    table = KeyedTable(rows.sparkSession, folder, StructType.fromDDL(schema_ddl), keys)
    measures = [field for field in table.schema if field.name not in keys]
    sums = [
        F.sum(field.name).cast(field.dataType).alias(field.name) for field in measures
    ]

    def compute_updated_totals(batch: DataFrame) -> DataFrame:
        return (
            to_increments(batch)
            .select(*table.schema.names, F.lit(True).alias("touched"))
            .unionByName(table.read(), allowMissingColumns=True)
            .groupBy(keys)
            .agg(*sums, F.bool_or("touched").alias("touched"))
            .filter("touched")
            .drop("touched")
        )

    return build_merge_job(rows, table, compute_updated_totals)


def category_returns(lines: DataFrame, products: DataFrame, folder: str) -> StreamJob:
    """Maintain units, return rate and net revenue per category from a stream of typed order lines.

    Each batch is pre-aggregated by product before the join, so the products table need not be small enough to
    broadcast and best-sellers do not cause skew.
    """

    def aggregate_by_product(batch: DataFrame) -> DataFrame:
        totals = batch.groupBy("product_id").agg(
            F.sum(purchased_units()).alias("purchased_qty"),
            F.sum(returned_units()).alias("returned_qty"),
            net_revenue().alias("amount"),
        )
        return totals.join(products, "product_id")

    schema_ddl = "category string, purchased_qty bigint, returned_qty bigint, amount decimal(38, 6)"
    job = _build_accumulation_job(
        lines, aggregate_by_product, schema_ddl, ["category"], folder
    )
    derived_columns = {
        "return_rate_percent": return_rate(
            F.col("purchased_qty"), F.col("returned_qty")
        ),
        "revenue": round_money("amount"),
    }
    return replace(
        job, read=lambda: job.read().withColumns(derived_columns).drop("amount")
    )


@reads_inboxes
def daily_region_revenue(
    raw_orders: DataFrame, raw_items: DataFrame, folder: str
) -> StreamJob:
    """Join raw orders and lines in any arrival order, and maintain line count and net revenue per region and day.

    Identical lines are deduplicated, as are orders with the same ID, day and region, so a status update adds nothing.
    There is no watermark, so all rows must be retained. They are stored in tables that each batch scans for its own
    order IDs.
    """
    spark = raw_orders.sparkSession
    if folders.exists(spark, f"{folder}/checkpoint/state"):
        raise ValueError(
            f"{folder} keeps its earlier rows in state stores, which are not read. Use a new folder."
        )
    orders = clean_orders(raw_orders).select(
        "order_id", day_of("order_date").alias("order_date"), "region_code"
    )
    items = clean_order_items(raw_items)
    order_store = DeduplicationStore(
        spark, f"{folder}/seen/orders", orders.schema, orders.columns
    )
    line_store = DeduplicationStore(
        spark, f"{folder}/seen/order_items", items.schema, items.columns
    )

    def join_incrementally(batch: DataFrame) -> DataFrame:
        # Derive the batch ID from the stored totals so that a batch replayed after a restart gets the same ID.
        latest_version = VersionedFolder(spark, folder).latest()
        batch_id = latest_version.number + 1 if latest_version else 0
        rows = materialize(batch).dropna(subset="order_id")
        key_filter = KeyFilter(rows.select("order_id"), rows.count())
        order_rows = order_store.add(
            rows.dropna(subset="order_date").select(orders.columns),
            batch_id,
            key_filter,
        )
        line_rows = line_store.add(
            rows.filter("is_line").select(items.columns), batch_id, key_filter
        )
        line_totals = line_rows.groupBy(
            "order_id", F.col("is_new").alias("lines_are_new")
        ).agg(F.count("*").alias("line_count"), net_revenue().alias("amount"))
        return line_totals.join(order_rows, "order_id").filter(
            "is_new OR lines_are_new"
        )

    events = items.withColumn("is_line", F.lit(True)).unionByName(
        orders, allowMissingColumns=True
    )
    schema_ddl = (
        "region_code string, order_date date, line_count bigint, amount decimal(38, 6)"
    )
    job = _build_accumulation_job(
        events, join_incrementally, schema_ddl, ["region_code", "order_date"], folder
    )
    return replace(
        job,
        read=lambda: job.read()
        .withColumn("revenue", round_money("amount"))
        .drop("amount"),
    )
