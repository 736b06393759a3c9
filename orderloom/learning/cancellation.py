"""Predict order cancellation from customer, time, region and basket features."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import timestamp_literal
from orderloom.functions.money import net_revenue, coalesce_zero
from orderloom.functions.rules import (
    has_named_customer,
    is_anonymous,
    is_cancelled,
    is_dated,
)
from orderloom.learning.classifier import log_scale, train_classifier, with_probability
from orderloom.model import Shop
from orderloom.operators.rows import join_aggregate
from orderloom.sources.scratch import materialize

_FEATURES = (
    "region_code",
    "tier",
    "hour",
    "basket_size",
    "lines",
    "value",
    "cancelled_before",
    "kept_before",
)

# Baskets with at least this many lines share one size bucket. The ``lines`` feature still distinguishes them.
_BULK_LINES = 8


def order_features(shop: Shop, cutoff: date) -> DataFrame:
    """Build features and a ``past`` flag for each dated order, materialized once for both training and scoring.

    Customer history features count only orders before the cutoff and exclude the current order.
    """
    is_before_cutoff = F.col("order_date") < timestamp_literal(cutoff)
    outcomes = {
        "cancelled_before": is_before_cutoff & is_cancelled(),
        "kept_before": is_before_cutoff & ~is_cancelled(),
    }
    customer_history = (
        shop.orders.filter(is_before_cutoff & has_named_customer())
        .groupBy("customer_id")
        .agg(*[F.count_if(outcome).alias(name) for name, outcome in outcomes.items()])
    )
    basket_totals = shop.order_items.groupBy("order_id").agg(
        F.count("*").alias("lines"), net_revenue().alias("revenue")
    )
    customers = shop.customers.select("customer_id", "customer_type").join(
        customer_history, "customer_id", "full"
    )
    orders = shop.orders.filter(is_dated()).join(basket_totals, "order_id", "left")
    features = join_aggregate(orders, customers, "customer_id", "left").select(
        "order_id",
        is_before_cutoff.alias("past"),
        is_cancelled().alias("cancelled"),
        "region_code",
        F.when(is_anonymous(), "anonymous")
        .otherwise(F.upper("customer_type"))
        .alias("tier"),
        F.hour("order_date").cast("string").alias("hour"),
        F.least(coalesce_zero("lines"), F.lit(_BULK_LINES))
        .cast("string")
        .alias("basket_size"),
        log_scale(F.col("lines")).alias("lines"),
        log_scale(F.col("revenue")).alias("value"),
        *[
            log_scale(F.col(name) - outcome.cast("int")).alias(name)
            for name, outcome in outcomes.items()
        ],
    )
    return materialize(features)


def train_cancellation_model(orders: DataFrame, model_path: str) -> None:
    """Train and save the model on the :func:`order_features` of orders before the cutoff."""
    train_classifier(orders.filter("past"), "cancelled", _FEATURES, model_path)


def score_cancellations(orders: DataFrame, model_path: str) -> DataFrame:
    """Return ``cancel_probability`` and the actual ``cancelled`` label for each order on or after the cutoff."""
    scored = with_probability(
        orders.filter(~F.col("past")), model_path, "cancel_probability"
    )
    return scored.select("order_id", "cancelled", "cancel_probability")
