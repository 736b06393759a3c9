"""Product sales performance and return rates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.analyses.totals import sold_products
from orderloom.functions.dates import month_label, month_of, week_of
from orderloom.functions.money import growth_percent, round_money, net_revenue
from orderloom.functions.rules import is_dated, return_rate
from orderloom.model import Shop
from orderloom.operators.ordering import top_per_group, with_dense_rank


def over_returned_products(shop: Shop) -> DataFrame:
    """Find products with more units returned than purchased."""
    over_returned = sold_products(shop).filter(
        F.col("returned_qty") > F.col("purchased_qty")
    )
    return over_returned.select(
        "product_id", "product_name", "purchased_qty", "returned_qty"
    )


def category_return_rate(shop: Shop) -> DataFrame:
    """Compute returned units as a percentage of purchased plus returned units per category, highest first."""
    return (
        sold_products(shop)
        .groupBy("category")
        .agg(
            return_rate(F.sum("purchased_qty"), F.sum("returned_qty")).alias(
                "return_rate_percent"
            )
        )
        .orderBy(F.desc("return_rate_percent"), "category")
    )


def product_rank_in_category(shop: Shop) -> DataFrame:
    """Return each sold product's dense rank by unrounded net revenue within its category."""
    products = sold_products(shop).select(
        "product_id", "product_name", "category", "revenue"
    )
    return with_dense_rank(
        products, group="category", measure="revenue", key="product_id"
    ).select(
        "category",
        "product_name",
        round_money("revenue").alias("total_revenue"),
        F.col("rank").alias("rank_in_category"),
    )


def _revenue_per_product(shop: Shop, period: Column) -> DataFrame:
    order_lines = shop.order_items.join(shop.orders.filter(is_dated()), "order_id")
    return order_lines.groupBy("product_id", period).agg(net_revenue().alias("revenue"))


def weekly_top_products(shop: Shop, n: int = 3) -> DataFrame:
    """Return the top ``n`` products by net revenue for each Monday-to-Sunday week."""
    weekly = _revenue_per_product(shop, week_of("order_date").alias("week_start")).join(
        shop.products, "product_id"
    )
    top_n = top_per_group(weekly, "week_start", [F.desc("revenue"), "product_id"], n)
    return top_n.select(
        "week_start",
        "position",
        "product_id",
        "product_name",
        round_money("revenue").alias("revenue"),
    )


def product_year_over_year(shop: Shop) -> DataFrame:
    """Compare each product's monthly net revenue with the same calendar month of the previous year."""
    same_month_window = Window.partitionBy("product_id", F.month("start")).orderBy(
        "start"
    )
    has_prev_year = F.lag("start").over(same_month_window) == F.add_months("start", -12)
    return (
        _revenue_per_product(shop, month_of("order_date").alias("start"))
        .withColumn(
            "previous", F.when(has_prev_year, F.lag("revenue").over(same_month_window))
        )
        .select(
            "product_id",
            month_label("start").alias("month"),
            round_money("revenue").alias("revenue"),
            round_money("previous").alias("prev_year_revenue"),
            growth_percent(F.col("revenue"), F.col("previous")).alias(
                "yoy_growth_percent"
            ),
        )
    )
