"""Unrounded base aggregates shared by most analyses.

Order items are pre-aggregated before joining, so a hot order or product key is reduced to one row and cannot skew the join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import month_of
from orderloom.functions.money import net_revenue, coalesce_zero
from orderloom.functions.rules import (
    has_customer,
    is_cancelled,
    purchased_units,
    returned_units,
)
from orderloom.model import Shop


def _line_totals(shop: Shop) -> DataFrame:
    return shop.order_items.groupBy("order_id").agg(net_revenue().alias("revenue"))


def orders_with_lines(shop: Shop) -> DataFrame:
    """Return orders that have at least one item, with their ``revenue``."""
    return shop.orders.join(_line_totals(shop), "order_id")


def all_orders_with_revenue(shop: Shop) -> DataFrame:
    """Return all orders with their ``revenue``, defaulting to 0 for orders without items."""
    return shop.orders.join(_line_totals(shop), "order_id", "left").withColumn(
        "revenue", coalesce_zero("revenue")
    )


def uncancelled_lines(shop: Shop) -> DataFrame:
    """Return order items whose order exists and is not cancelled."""
    return shop.order_items.join(
        shop.orders.filter(~is_cancelled()), "order_id", "left_semi"
    )


def sold_products(shop: Shop) -> DataFrame:
    """Return products that have order items, with their ``revenue``, ``purchased_qty`` and ``returned_qty``."""
    totals = shop.order_items.groupBy("product_id").agg(
        net_revenue().alias("revenue"),
        F.sum(purchased_units()).alias("purchased_qty"),
        F.sum(returned_units()).alias("returned_qty"),
    )
    return totals.join(shop.products, "product_id")


def customer_revenue(shop: Shop, exclude_unknown: bool = False) -> DataFrame:
    """Return lifetime ``revenue`` for each customer with at least one order item."""
    orders = orders_with_lines(shop).filter(has_customer(exclude_unknown))
    return orders.groupBy("customer_id").agg(F.sum("revenue").alias("revenue"))


def monthly_customer_revenue(shop: Shop, exclude_unknown: bool = False) -> DataFrame:
    """Sum ``revenue`` by customer and ``month`` over orders with items. Undated orders have a null month."""
    orders = orders_with_lines(shop).filter(has_customer(exclude_unknown))
    return orders.groupBy("customer_id", month_of("order_date").alias("month")).agg(
        F.sum("revenue").alias("revenue")
    )
