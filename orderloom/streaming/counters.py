"""Streaming aggregations. Each uses map-side partial aggregation and keeps one small state row per group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.cleaning.quality import item_anomaly_aggregates
from orderloom.functions import rules
from orderloom.functions.dates import day_of
from orderloom.functions.text import empty_to_null
from orderloom.streaming.runner import StreamJob, reads_inboxes, build_upsert_job


@reads_inboxes
def item_anomaly_counters(raw_items: DataFrame, folder: str) -> StreamJob:
    """Count raw line items, returns, zero quantities and excessive discounts per product."""
    anomaly_counts = raw_items.groupBy(
        empty_to_null(F.col("product_id")).alias("product_id")
    ).agg(F.count("*").alias("line_count"), *item_anomaly_aggregates())
    return build_upsert_job(anomaly_counts, ["product_id"], folder)


def sliding_order_counts(
    orders: DataFrame, folder: str, window_days: int = 7
) -> StreamJob:
    """Count total, cancelled and anonymous orders per region in windows of whole days that slide by one day."""
    window_counts = (
        orders.filter(rules.is_dated())
        .withColumn(
            "days_back", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
        )
        .withColumn("window_start", F.date_sub(day_of("order_date"), "days_back"))
        .groupBy(
            "window_start",
            F.date_add("window_start", window_days - 1).alias("window_end"),
            "region_code",
        )
        .agg(
            F.count("*").alias("order_count"),
            F.count_if(rules.is_cancelled()).alias("cancelled_count"),
            F.count_if(rules.is_anonymous()).alias("anonymous_count"),
        )
    )
    return build_upsert_job(window_counts, ["window_start", "region_code"], folder)


def customer_risk(
    orders: DataFrame, folder: str, risk_days: int = rules.RISK_GAP_DAYS
) -> StreamJob:
    """Track each customer's mean days between orders and risk flag. State per customer is two dates and two counts."""
    order_day = day_of("order_date")
    customer_metrics = (
        orders.filter(rules.has_customer())
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("order_count"),
            F.max(order_day).alias("last_order_date"),
            rules.mean_gap_days(order_day).alias("mean_gap_days"),
        )
        .withColumn("risk_flag", rules.risk_flag(F.col("mean_gap_days"), risk_days))
    )
    return build_upsert_job(customer_metrics, ["customer_id"], folder)
