"""Warehouse data quality metrics: rule violations that key constraints do not catch, and order arrival delays."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.dates import day_of
from orderloom.functions.money import line_revenue, percent
from orderloom.functions.rules import is_dated, is_purchase
from orderloom.functions.text import is_email
from orderloom.model import (
    CUSTOMER_TYPES,
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    REGIONS,
    STATUSES,
    Shop,
    Table,
)
from orderloom.operators.rows import union_all


def _is_null_or_not_in(column: str, allowed: tuple[str, ...]) -> Column:
    return F.col(column).isNull() | ~F.col(column).isin(*allowed)


def _count_rule_violations(table: Table, df: DataFrame, **rules: Column) -> DataFrame:
    counts = df.agg(
        F.count("*").alias("all_rows"),
        *[F.count_if(rule).alias(name) for name, rule in rules.items()]
    )
    return counts.unpivot("all_rows", list(rules), "rule", "row_count").select(
        F.lit(table.name).alias("table_name"),
        "rule",
        "row_count",
        percent(F.col("row_count"), F.col("all_rows")).alias("share_percent"),
    )


def rule_violations(shop: Shop) -> DataFrame:
    """Return the count and percentage of rows that violate each data quality ``rule``, per table.

    These rows load successfully but distort analyses. For example, a lowercase status is not recognized as
    cancelled, and an order line without a price contributes no revenue.
    """
    nonempty_orders = shop.order_items.select(
        "order_id", F.lit(True).alias("has_lines")
    ).distinct()
    return union_all(
        [
            _count_rule_violations(
                CUSTOMERS,
                shop.customers,
                invalid_email=~is_email(F.col("email")),
                no_registration_date=F.col("registration_date").isNull(),
                unknown_type=_is_null_or_not_in("customer_type", CUSTOMER_TYPES),
            ),
            _count_rule_violations(
                PRODUCTS,
                shop.products,
                no_category=F.col("category").isNull(),
                no_cost=F.col("cost_price").isNull(),
            ),
            _count_rule_violations(
                ORDERS,
                shop.orders.join(nonempty_orders, "order_id", "left").join(
                    shop.customers, "customer_id", "left"
                ),
                no_date=~is_dated(),
                before_registration=day_of("order_date") < F.col("registration_date"),
                unknown_status=_is_null_or_not_in("status", STATUSES),
                unknown_region=_is_null_or_not_in("region_code", REGIONS),
                no_lines=F.col("has_lines").isNull(),
            ),
            _count_rule_violations(
                ORDER_ITEMS,
                shop.order_items.join(shop.products, "product_id", "left"),
                no_units=F.col("quantity").isNull() | (F.col("quantity") == 0),
                no_price=F.col("unit_price").isNull(),
                sold_below_cost=is_purchase()
                & (line_revenue() < F.col("quantity") * F.col("cost_price")),
            ),
        ]
    )


def order_arrival_delays(orders: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Count dated orders by ``days_late``, with the cumulative percentage of arrived orders.

    Use this to decide how long to wait for late-arriving data before a period's report is final. ``arrivals`` has a
    row with ``order_id`` and ``arrived_at`` for every arrival; the first one on or after the order date is used.
    Orders with only earlier arrivals are counted separately as ``dated_ahead``, and those with none as ``not_logged``,
    so a mistyped date affects no other order. The final window processes only one row per delay.
    """
    dated_orders = orders.filter(is_dated()).select(
        "order_id", day_of("order_date").alias("day")
    )
    arrival_days = arrivals.groupBy("order_id").agg(
        F.collect_set(day_of("arrived_at")).alias("days")
    )
    days_late = F.datediff(
        F.array_min(F.filter("days", lambda day: day >= F.col("day"))), "day"
    )
    status = (
        F.when(F.col("days_late") >= 0, "arrived")
        .when(F.size("days") > 0, "dated_ahead")
        .otherwise("not_logged")
    )
    window = Window.partitionBy("arrival").orderBy("days_late")
    arrived_pct = percent(
        F.sum("order_count").over(window),
        F.sum("order_count").over(Window.partitionBy("arrival")),
    )
    return (
        dated_orders.join(arrival_days, "order_id", "left")
        .withColumn("days_late", days_late)
        .groupBy(status.alias("arrival"), "days_late")
        .agg(F.count("*").alias("order_count"))
        .withColumn("arrived_percent", F.when(F.col("days_late") >= 0, arrived_pct))
        .orderBy("arrival", "days_late")
    )
