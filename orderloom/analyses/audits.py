"""Audits that flag lines and orders for review: returns, price outliers and duplicate submissions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import day_of, epoch_microseconds
from orderloom.functions.rules import (
    has_named_customer,
    is_dated,
    is_purchase,
    is_return,
    returned_units,
)
from orderloom.model import Shop
from orderloom.operators.medians import exact_medians
from orderloom.operators.ordering import with_previous
from orderloom.sources.scratch import materialize_lookup_table, materialize


def returns_matched_to_purchases(shop: Shop) -> DataFrame:
    """Match each returned line to the customer's latest purchase of that product at or before the return.

    Anonymous and undated orders are never matched. This as-of join sorts returns and candidate purchases into one
    timeline and carries the last purchase forward, which avoids generating every return-purchase pair.
    """
    lines = shop.order_items.join(shop.orders, "order_id").select(
        "item_id", "customer_id", "product_id", "order_date", "quantity"
    )
    keys = ["customer_id", "product_id"]
    returns = materialize(lines.filter(is_return()))
    purchases = lines.filter(is_purchase() & is_dated() & has_named_customer())
    timeline = purchases.join(
        materialize_lookup_table(returns.select(keys).distinct()), keys, "left_semi"
    ).unionByName(returns)

    purchase = F.when(
        is_purchase(), F.struct(F.struct(keys).alias("owner"), "item_id", "order_date")
    )
    matched = with_previous(
        timeline, [*keys, "order_date", is_return(), "item_id"], purchase
    )
    return (
        matched.filter(is_return())
        .withColumn(
            "previous",
            F.when(F.col("previous.owner") == F.struct(keys), F.col("previous")),
        )
        .select(
            "item_id",
            *keys,
            returned_units().alias("returned_qty"),
            F.col("previous.item_id").alias("purchase_item_id"),
            F.datediff(day_of("order_date"), day_of("previous.order_date")).alias(
                "days_since_purchase"
            ),
        )
    )


def price_outlier_lines(shop: Shop, factor: int = 5) -> DataFrame:
    """Return lines priced more than ``factor`` times above or below their product's exact median price."""
    price = F.col("unit_price")
    median = F.col("median")
    medians = materialize_lookup_table(
        exact_medians(shop.order_items, "product_id", "unit_price").filter(median > 0)
    )
    return (
        shop.order_items.join(medians, "product_id")
        .filter((price > median * factor) | (price * factor < median))
        .select(
            "item_id",
            "order_id",
            "product_id",
            "unit_price",
            median.cast("double").alias("median_price"),
        )
    )


def _basket_fingerprints(lines: DataFrame) -> DataFrame:
    """Fingerprint each order's product set with a 128-bit hash and its size, to avoid collecting it into an array."""
    hashes = [
        F.bit_xor(F.xxhash64(F.lit(salt), "product_id")).alias(salt)
        for salt in ("upper", "lower")
    ]
    basket_items = lines.select("order_id", "product_id").distinct()
    return basket_items.groupBy("order_id").agg(
        F.struct(*hashes, F.count("*").alias("size")).alias("basket")
    )


def _candidate_duplicate_orders(orders: DataFrame, within_seconds: int) -> DataFrame:
    """Return a small superset of the orders at most ``within_seconds`` from another by the same named customer.

    Each order is assigned to its time bucket of that length and the next, so two such orders always share a bucket.
    """
    bucket = F.floor(F.col("time") / (within_seconds * 1_000_000 + 1))
    bucketed = (
        orders.filter(is_dated() & has_named_customer())
        .select(
            "customer_id",
            epoch_microseconds(F.col("order_date")).alias("time"),
            "order_id",
        )
        .withColumn("slot", F.explode(F.array(bucket, bucket + 1)))
    )
    collisions = materialize_lookup_table(
        bucketed.groupBy("customer_id", "slot").count().filter(F.col("count") > 1)
    )
    return (
        bucketed.join(collisions, ["customer_id", "slot"], "left_semi")
        .drop("slot")
        .distinct()
    )


def double_submitted_orders(shop: Shop, within_seconds: int = 600) -> DataFrame:
    """Return orders placed at most ``within_seconds`` after a named customer last ordered the same product set.

    Filtering on time first eliminates nearly all orders, so only the remaining candidates' lines are compared.
    """
    candidates = materialize_lookup_table(
        _candidate_duplicate_orders(shop.orders, within_seconds)
    )
    baskets = _basket_fingerprints(
        shop.order_items.join(candidates, "order_id", "left_semi")
    )
    orders = baskets.join(candidates, "order_id").select(
        "customer_id", "basket", "time", "order_id"
    )
    gap_micros = F.col("time") - F.col("previous.time")
    is_repeat = (F.col("previous.customer_id") == F.col("customer_id")) & (
        F.col("previous.basket") == F.col("basket")
    )
    return (
        with_previous(orders, orders.columns, F.struct(orders.columns))
        .filter(is_repeat & (gap_micros <= within_seconds * 1_000_000))
        .select(
            "order_id",
            "customer_id",
            F.col("previous.order_id").alias("previous_order_id"),
            F.floor(gap_micros / 1_000_000).alias("seconds_apart"),
        )
    )
