"""Revenue and order volume by time, region and category."""

from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.analyses.totals import orders_with_lines, uncancelled_lines
from orderloom.functions.dates import day_of, month_label, month_of
from orderloom.functions.money import (
    growth_percent,
    line_revenue,
    round_money,
    net_revenue,
    coalesce_zero,
    percent,
)
from orderloom.functions.rules import (
    has_customer,
    is_anonymous,
    is_cancelled,
    is_purchase,
    is_return,
)
from orderloom.model import Shop
from orderloom.operators.rows import repartition_by_workload
from orderloom.sources.scratch import materialize

# Bit set in a row's level (its grouping ID) when the dimension is rolled up.
_CUBE_BITS = {"month": 4, "region_code": 2, "category": 1}
_CUBE_LEVELS = list(range(2 ** len(_CUBE_BITS)))


def revenue_by_category(shop: Shop) -> DataFrame:
    """Return net revenue per category, highest first, excluding cancelled orders."""
    return (
        uncancelled_lines(shop)
        .groupBy("product_id")
        .agg(net_revenue().alias("revenue"))
        .join(shop.products, "product_id")
        .groupBy("category")
        .agg(round_money(F.sum("revenue")).alias("total_revenue"))
        .orderBy(F.desc("total_revenue"), "category")
    )


def monthly_order_counts(shop: Shop, months: int = 12) -> DataFrame:
    """Count orders per month over a lookback of ``months`` months, through the latest order date.

    The first and last months are partial. A start date that does not exist, such as 29 February, rolls forward.
    """
    max_date = F.max("order_date").cast("date")
    start_date = shop.orders.agg(
        F.date_add(
            F.add_months(F.trunc(max_date, "month"), -months), F.day(max_date) - 1
        )
    )
    return (
        shop.orders.filter(day_of("order_date") >= start_date.scalar())
        .groupBy(month_of("order_date").alias("month"))
        .agg(F.count("*").alias("order_count"))
        .withColumn("month", month_label("month"))
        .orderBy("month")
    )


def daily_region_totals(shop: Shop) -> DataFrame:
    """Return unrounded ``revenue`` and the ``orders`` count per region and day, for uncancelled orders with lines."""
    return (
        orders_with_lines(shop)
        .filter(~is_cancelled())
        .groupBy("region_code", day_of("order_date").alias("order_date"))
        .agg(F.sum("revenue").alias("revenue"), F.count("*").alias("orders"))
    )


def with_running_revenue(daily: DataFrame) -> DataFrame:
    """Add rounded ``daily_revenue`` and ``running_total`` columns to the output of :func:`daily_region_totals`."""
    window = (
        Window.partitionBy("region_code")
        .orderBy("order_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return daily.withColumns(
        {
            "daily_revenue": round_money("revenue"),
            "running_total": round_money(F.sum("revenue").over(window)),
        }
    )


def regional_running_revenue(shop: Shop) -> DataFrame:
    """Return each region's net revenue and running total for days with sales, excluding cancelled orders.

    Undated orders are grouped under a null date, which sorts first.
    """
    running_totals = with_running_revenue(daily_region_totals(shop))
    return running_totals.drop("revenue", "orders").orderBy("region_code", "order_date")


def year_over_year_revenue(
    shop: Shop, align: Literal["rows", "calendar"] = "rows"
) -> DataFrame:
    """Return monthly net revenue with the previous year's revenue and the percentage growth.

    ``align="rows"`` lags by twelve rows: a month without sales shifts the comparison, and the row for undated
    orders counts toward the offset. ``align="calendar"`` uses the same calendar month of the previous year.
    The window is unpartitioned, but processes only one row per month.
    """
    month_number = F.year("start") * 12 + F.month("start")
    prev_year_exprs = {
        "rows": F.lag("revenue", 12).over(Window.orderBy("start")),
        "calendar": F.when(
            month_number.isNotNull(),
            F.max("revenue").over(Window.orderBy(month_number).rangeBetween(-12, -12)),
        ),
    }
    if align not in prev_year_exprs:
        raise ValueError(
            f"align must be one of {', '.join(prev_year_exprs)}, not {align!r}."
        )
    return (
        orders_with_lines(shop)
        .groupBy(month_of("order_date").alias("start"))
        .agg(F.sum("revenue").alias("revenue"))
        .withColumn("previous", prev_year_exprs[align])
        .select(
            month_label("start").substr(1, 4).alias("year"),
            month_label("start").substr(6, 2).alias("month"),
            round_money("revenue").alias("revenue"),
            round_money("previous").alias("prev_year_revenue"),
            growth_percent(F.col("revenue"), F.col("previous")).alias(
                "yoy_growth_percent"
            ),
        )
        .orderBy("year", "month")
    )


def _expand_cube_levels(df: DataFrame) -> DataFrame:
    """Explode each row into one row per cube ``level``, setting rolled-up dimensions to null."""
    dimensions = {
        name: F.when(F.col("level").bitwiseAND(bit) == 0, F.col(name))
        for name, bit in _CUBE_BITS.items()
    }
    return df.withColumn("level", F.explode(F.lit(_CUBE_LEVELS))).withColumns(
        dimensions
    )


def revenue_cube(shop: Shop) -> DataFrame:
    """Build a cube of net revenue, orders and customers by month, region and category, excluding cancelled orders.

    ``level`` is a bitmask of the rolled-up dimensions: 4 for month, 2 for region and 1 for category. Revenue and order
    counts are rolled up from the finest grain. Customer rows are repartitioned by customer before being exploded per
    level, so deduplicating the exploded rows needs no shuffle.
    """
    is_first = (
        F.row_number().over(Window.partitionBy("order_id").orderBy("category")) == 1
    )
    sales = materialize(
        shop.order_items.join(shop.products, "product_id")
        .groupBy("order_id", "category")
        .agg(F.sum(line_revenue()).alias("revenue"))
        .withColumn("is_first", is_first)
        .join(
            shop.orders.filter(~is_cancelled()).withColumn(
                "month", month_of("order_date")
            ),
            "order_id",
        )
        .select("customer_id", *_CUBE_BITS, "revenue", "is_first")
    )
    base_totals = sales.groupBy(*_CUBE_BITS).agg(
        F.sum("revenue").alias("revenue"),
        F.count("*").alias("orders"),
        F.count_if("is_first").alias("first_orders"),
    )
    customer_cells = (
        sales.filter(has_customer()).select("customer_id", *_CUBE_BITS).distinct()
    )
    repartitioned = repartition_by_workload(
        customer_cells, "customer_id", work_rows=sales.count() * len(_CUBE_LEVELS)
    )
    customer_counts = (
        _expand_cube_levels(repartitioned)
        .distinct()
        .groupBy("level", *_CUBE_BITS)
        .count()
    )

    is_grouped_by_category = F.col("level").bitwiseAND(_CUBE_BITS["category"]) == 0
    return (
        _expand_cube_levels(base_totals)
        .unionByName(customer_counts, allowMissingColumns=True)
        .groupBy("level", *_CUBE_BITS)
        .agg(
            round_money(F.sum("revenue")).alias("revenue"),
            F.sum(
                F.when(is_grouped_by_category, F.col("orders")).otherwise(
                    F.col("first_orders")
                )
            ).alias("order_count"),
            coalesce_zero(F.sum("count")).alias("customer_count"),
        )
        .withColumn("month", month_label("month"))
    )


def revenue_reconciliation(shop: Shop) -> DataFrame:
    """Reconcile monthly gross sales to net revenue through discounts and refunds.

    Cancelled and anonymous revenue are also reported, since only some analyses exclude them.
    """
    order_totals = shop.order_items.groupBy("order_id").agg(
        F.sum(F.when(is_purchase(), F.col("quantity") * F.col("unit_price"))).alias(
            "gross"
        ),
        F.sum(F.when(is_return(), -line_revenue())).alias("refunded"),
        net_revenue().alias("net"),
    )
    gross, refunded, net = (
        coalesce_zero(F.sum(name)) for name in ("gross", "refunded", "net")
    )
    return (
        shop.orders.join(order_totals, "order_id")
        .groupBy(month_of("order_date").alias("month"))
        .agg(
            round_money(gross).alias("gross_sales"),
            round_money(gross - refunded - net).alias("discounts"),
            round_money(refunded).alias("refunds"),
            round_money(net).alias("net_revenue"),
            round_money(
                coalesce_zero(F.sum(F.when(is_cancelled(), F.col("net"))))
            ).alias("cancelled_revenue"),
            round_money(
                coalesce_zero(F.sum(F.when(is_anonymous(), F.col("net"))))
            ).alias("anonymous_revenue"),
        )
        .withColumn("month", month_label("month"))
    )


def subcategory_margin(shop: Shop) -> DataFrame:
    """Return net revenue, cost of goods and margin per subcategory, excluding cancelled orders.

    Lines for products with a null cost would inflate the margin, so they are only counted in ``uncosted_lines``.
    """
    product_totals = (
        uncancelled_lines(shop)
        .groupBy("product_id")
        .agg(
            net_revenue().alias("sold_for"),
            F.sum("quantity").alias("units"),
            F.count("*").alias("lines"),
        )
    )
    has_cost = F.col("cost_price").isNotNull()
    revenue = coalesce_zero(F.sum(F.when(has_cost, F.col("sold_for"))))
    cost = coalesce_zero(F.sum(F.col("units") * F.col("cost_price")))
    return (
        product_totals.join(shop.products, "product_id")
        .groupBy("category", "subcategory")
        .agg(
            round_money(revenue).alias("revenue"),
            round_money(cost).alias("cost"),
            round_money(revenue - cost).alias("margin"),
            percent(revenue - cost, revenue).alias("margin_percent"),
            coalesce_zero(F.sum(F.when(~has_cost, F.col("lines")))).alias(
                "uncosted_lines"
            ),
        )
    )


def order_line_fact(shop: Shop) -> DataFrame:
    """Enrich each order line with order, customer and product attributes, which are null if the parent is missing.

    No join follows an aggregation, so adaptive query execution can split skewed customer, order or product keys
    in every join.
    """
    orders = shop.orders.join(shop.customers, "customer_id", "left")
    return (
        shop.order_items.join(shop.products, "product_id", "left")
        .join(orders, "order_id", "left")
        .select(
            "item_id",
            "order_id",
            "product_id",
            "customer_id",
            "order_date",
            month_label("order_date").alias("order_month"),
            "status",
            "region_code",
            "customer_type",
            "category",
            "quantity",
            line_revenue().alias("line_revenue"),
        )
    )
