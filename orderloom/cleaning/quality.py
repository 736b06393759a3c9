"""Data quality reports for raw exports. Rows are checked as received, including duplicates."""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.cleaning.cleaners import (
    MAX_DISCOUNT,
    clean_orders,
    clean_tables,
    empty_cells_to_null,
    normalized_product_name,
)
from orderloom.functions.dates import timestamp_literal, parse_export_timestamp
from orderloom.functions.money import coalesce_zero
from orderloom.functions.numerals import exceeds, is_negative, is_zero
from orderloom.functions.text import empty_to_null, is_email, is_padded, strip
from orderloom.model import ORDER_ITEMS, ORDERS, PRODUCTS, TABLES, Shop, Table
from orderloom.operators.concurrency import run_concurrently
from orderloom.operators.keys import find_orphans, find_invalid_keys
from orderloom.operators.rows import union_all
from orderloom.sources.tables import literal_table

# Quality report metrics, in output order.
QUALITY_METRICS = (
    "missing_customer_id",
    "unparseable_order_date",
    "product_names_normalized",
    "invalid_emails",
    "invalid_order_references",
    "negative_quantities",
    "zero_quantities",
    "discounts_over_100",
)


def invalid_emails(raw_customers: DataFrame) -> DataFrame:
    """Return the ID of each customer row with a missing or malformed email."""
    return (
        raw_customers.filter(~is_email(F.col("email")))
        .select("customer_id")
        .transform(empty_cells_to_null)
    )


def orphan_order_items(raw_items: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Return raw order items with no matching order in the export."""
    return find_orphans(empty_cells_to_null(raw_items), raw_orders, "order_id")


def future_orders(raw_orders: DataFrame, as_of: datetime) -> DataFrame:
    """Return cleaned orders dated strictly after ``as_of``. These are usually data entry errors."""
    return clean_orders(raw_orders).filter(
        F.col("order_date") > timestamp_literal(as_of)
    )


def item_anomaly_aggregates() -> list[Column]:
    """Build aggregates that count returns, zero quantities and discounts above 100 in raw order items."""
    return [
        F.count_if(is_negative(F.col("quantity"))).alias("negative_quantities"),
        F.count_if(is_zero(F.col("quantity"))).alias("zero_quantities"),
        F.count_if(exceeds(F.col("discount_percent"), MAX_DISCOUNT)).alias(
            "discounts_over_100"
        ),
    ]


def item_anomaly_counts(raw_items: DataFrame) -> DataFrame:
    """Compute :func:`item_anomaly_aggregates` over the whole table, returning a single row."""
    return raw_items.agg(*item_anomaly_aggregates())


def repair_count_aggregates(table: Table) -> list[Column]:
    """Build aggregates that count the values in a raw table that need cleaning or review."""
    if table is ORDERS:
        return [
            F.count_if(empty_to_null(strip(F.col("customer_id"))).isNull()).alias(
                "missing_customer_id"
            ),
            F.count_if(parse_export_timestamp(F.col("order_date")).isNull()).alias(
                "unparseable_order_date"
            ),
        ]
    if table is PRODUCTS:
        is_normalized = empty_to_null(F.col("product_name")).eqNullSafe(
            normalized_product_name()
        )
        return [F.count_if(~is_normalized).alias("product_names_normalized")]
    return item_anomaly_aggregates() if table is ORDER_ITEMS else []


def quality_report(raw: Shop) -> DataFrame:
    """Return the eight ``QUALITY_METRICS`` as ``position, metric, row_count``, without cleaning or writing data."""
    metric_dfs = [
        *(
            raw[table].agg(*repair_count_aggregates(table))
            for table in (ORDERS, PRODUCTS, ORDER_ITEMS)
        ),
        invalid_emails(raw.customers).agg(F.count("*").alias("invalid_emails")),
        orphan_order_items(raw.order_items, raw.orders).agg(
            F.count("*").alias("invalid_order_references")
        ),
    ]
    position = F.array_position(F.lit(list(QUALITY_METRICS)), F.col("metric")).cast(
        "int"
    )
    return (
        union_all(
            df.unpivot([], df.columns, "metric", "row_count") for df in metric_dfs
        )
        .select(position.alias("position"), "metric", "row_count")
        .orderBy("position")
        .limit(len(QUALITY_METRICS))
    )


def primary_key_violations(raw: Shop) -> DataFrame:
    """Return each table's null and duplicate primary keys with their row counts."""
    return union_all(
        find_invalid_keys(empty_cells_to_null(raw[table]), table.key).select(
            F.lit(table.name).alias("table_name"), "*"
        )
        for table in TABLES
    )


def foreign_key_violations(raw: Shop) -> DataFrame:
    """Return one row per child row and foreign key still unmatched after cleaning. Violations do not cascade."""
    cleaned = clean_tables(raw)

    def find_violations(table: Table, parent: Table) -> DataFrame:
        return find_orphans(cleaned[table], cleaned[parent], parent.key).select(
            F.lit(f"{table.name}.{parent.key}").alias("relation"),
            F.col(table.key).alias("child_key"),
            F.col(parent.key).alias("missing_key"),
        )

    checks = [
        partial(find_violations, table, parent)
        for table in TABLES
        for parent in table.parents
    ]
    return union_all(run_concurrently(raw.orders.sparkSession, *checks))


def column_profile(raw: Shop) -> DataFrame:
    """Profile each export column: row, missing, distinct and padded value counts, plus maximum length.

    Each table is scanned once. Counts are pre-aggregated by value, so a frequent value is shuffled once per
    task and evaluated once.
    """
    columns = [
        (table.name, index, name)
        for table in TABLES
        for index, name in enumerate(table.columns)
    ]
    exploded_df = union_all(
        empty_cells_to_null(raw[table]).select(
            F.lit(table.name).alias("table_name"),
            F.posexplode(F.array(table.columns)).alias("index", "value"),
        )
        for table in TABLES
    )
    value = F.col("value")
    profiles = (
        exploded_df.groupBy("table_name", "index", "value")
        .count()
        .groupBy("table_name", "index")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(value.isNull(), F.col("count"))).alias("missing_count"),
            F.count(value).alias("distinct_count"),
            F.sum(F.when(is_padded(value), F.col("count"))).alias("padded_count"),
            F.max(F.length(value)).alias("max_length"),
        )
    )
    count_cols = [
        coalesce_zero(name).alias(name)
        for name in ("row_count", "missing_count", "distinct_count", "padded_count")
    ]
    return (
        literal_table(
            exploded_df.sparkSession,
            columns,
            "table_name string, index int, column_name string",
        )
        .join(profiles, ["table_name", "index"], "left")
        .select("table_name", "column_name", *count_cols, "max_length")
    )
