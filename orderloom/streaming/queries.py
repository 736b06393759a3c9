"""Replay a snapshot folder through the streaming jobs. Files, checkpoints and results go to scratch space."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.model import ORDER_ITEMS, ORDERS
from orderloom.sources import snapshot
from orderloom.streaming import counters, ingestion, revenue, sessions
from orderloom.streaming.replay import Replay


def stream_clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the export's orders, cleaned and appended as their files arrive."""
    replay = Replay(spark, folder)
    return replay.run(
        ingestion.cleaned_orders(replay.raw(ORDERS), replay.output_folder)
    )


def stream_distinct_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the export's order lines, cleaned and deduplicated."""
    replay = Replay(spark, folder)
    return replay.run(
        ingestion.distinct_lines(replay.raw(ORDER_ITEMS), replay.output_folder)
    )


def stream_item_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Compute running counts of returns, zero quantities and excess discounts per product."""
    replay = Replay(spark, folder)
    return replay.run(
        counters.item_anomaly_counters(replay.raw(ORDER_ITEMS), replay.output_folder)
    )


def stream_daily_region_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Compute net revenue per region and day by joining the raw order and order line streams."""
    replay = Replay(spark, folder)
    return replay.run(
        revenue.daily_region_revenue(
            replay.raw(ORDERS), replay.raw(ORDER_ITEMS), replay.output_folder
        )
    )


def stream_category_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute revenue and return rate per category incrementally as order lines arrive."""
    replay = Replay(spark, folder)
    products = snapshot.warehouse(spark, folder).products
    return replay.run(
        revenue.category_returns(
            replay.typed(ORDER_ITEMS), products, replay.output_folder
        )
    )


def stream_sliding_week_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Count orders per region in seven-day windows that slide daily."""
    replay = Replay(spark, folder)
    return replay.run(
        counters.sliding_order_counts(replay.typed(ORDERS), replay.output_folder)
    )


def stream_customer_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each customer's mean gap between orders and risk flag from an out-of-order stream."""
    replay = Replay(spark, folder)
    return replay.run(
        counters.customer_risk(replay.typed(ORDERS), replay.output_folder)
    )


def stream_order_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize the orders of identified customers. Late orders can extend or merge sessions."""
    replay = Replay(spark, folder)
    return replay.run(
        sessions.order_sessions(replay.typed(ORDERS), replay.output_folder)
    )
