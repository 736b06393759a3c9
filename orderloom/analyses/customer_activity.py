"""Customer activity over time: deliveries, gaps between orders, category shifts and rolling counts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.analyses.customer_value import customer_value_quartiles
from orderloom.functions.dates import day_of
from orderloom.functions.money import coalesce_zero
from orderloom.functions.rules import (
    RISK_GAP_DAYS,
    has_customer,
    is_dated,
    is_delivered,
    mean_gap_days,
    risk_flag,
)
from orderloom.model import Shop
from orderloom.operators.rows import repeat_rows


def customers_never_delivered(shop: Shop, exclude_unknown: bool = False) -> DataFrame:
    """Return customers who have ordered but never had an order delivered."""
    return (
        shop.orders.filter(has_customer(exclude_unknown))
        .groupBy("customer_id")
        .agg(F.bool_or(is_delivered()).alias("delivered"))
        .filter(~F.col("delivered"))
        .select("customer_id")
    )


def order_gaps(
    shop: Shop, risk_days: int = RISK_GAP_DAYS, exclude_unknown: bool = False
) -> DataFrame:
    """Return each order with the days since the customer's previous order and a risk flag based on their mean gap.

    The windows run over one row per customer and day, which bounds partition size even for the placeholder customer.
    Each day is then expanded back to one row per order: the first gets the day's gap, and the rest a gap of 0.
    """
    day_window = Window.partitionBy("customer_id").orderBy("order_date")
    lifetime_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    span_days = F.datediff(
        F.max("order_date").over(lifetime_window),
        F.min("order_date").over(lifetime_window),
    )
    mean_gap = F.try_divide(
        span_days, F.sum(F.when(is_dated(), F.col("count"))).over(lifetime_window) - 1
    )
    daily_orders = (
        shop.orders.filter(has_customer(exclude_unknown))
        .groupBy("customer_id", day_of("order_date").alias("order_date"))
        .count()
        .withColumns(
            {
                "previous_day": F.lag("order_date").over(day_window),
                "risk_flag": risk_flag(mean_gap, risk_days),
            }
        )
    )
    prev_date = F.when(F.col("order_of_day") == 1, F.col("previous_day")).otherwise(
        F.col("order_date")
    )
    return (
        repeat_rows(
            daily_orders.withColumnRenamed("count", "order_of_day"), "order_of_day"
        )
        .withColumns(
            {
                "previous_order_date": prev_date,
                "days_gap": F.datediff("order_date", prev_date).cast("long"),
            }
        )
        .orderBy("customer_id", "order_date", "order_of_day")
        .select(
            "customer_id", "order_date", "previous_order_date", "days_gap", "risk_flag"
        )
    )


def category_shift(shop: Shop, exclude_unknown: bool = False) -> DataFrame:
    """Compare the categories of each customer's first and latest line, ordered by order time and item id."""
    line = F.struct("item_id", "category")
    first_last_lines = (
        shop.order_items.join(shop.products, "product_id")
        .groupBy("order_id")
        .agg(F.min(line).alias("first"), F.max(line).alias("last"))
    )
    is_unchanged = F.col("first_category").eqNullSafe(F.col("recent_category"))
    return (
        first_last_lines.join(
            shop.orders.filter(has_customer(exclude_unknown)), "order_id"
        )
        .groupBy("customer_id")
        .agg(
            F.min(F.struct("order_date", "first"))["first"]["category"].alias(
                "first_category"
            ),
            F.max(F.struct("order_date", "last"))["last"]["category"].alias(
                "recent_category"
            ),
        )
        .withColumn("category_shift", F.when(is_unchanged, "No").otherwise("Yes"))
    )


def _rolling_count_deltas(orders: DataFrame, days: int) -> DataFrame:
    """Return the deltas to each region's rolling counts of ``orders`` and ``customers`` by ``day``.

    A customer is active from an order day until the window expires or they order again. These intervals do not
    overlap, so summing +1 at each start and -1 at each end gives the distinct customer count.
    """

    def delta(day: Column, order_delta: Column, customer_delta: int) -> Column:
        return F.struct(
            day.alias("day"),
            order_delta.alias("orders"),
            F.lit(customer_delta).alias("customers"),
        )

    next_day = F.lead("day").over(
        Window.partitionBy("region_code", "customer_id").orderBy("day")
    )
    expiry = F.date_add("day", days)
    intervals = (
        orders.groupBy("region_code", "customer_id", "day")
        .count()
        .withColumn("end", F.least(next_day, expiry))
    )
    deltas = [
        delta(F.col("day"), F.col("count"), 1),
        delta(F.col("end"), F.lit(0), -1),
        delta(expiry, -F.col("count"), 0),
    ]
    return intervals.select("region_code", F.inline(F.array(*deltas)))


def _regional_calendar(orders: DataFrame) -> DataFrame:
    """Build a date spine with one row per region and ``day``, from the first to the last order overall."""
    date_range = orders.agg(
        F.struct(F.min("day").alias("first"), F.max("day").alias("last"))
    ).scalar()
    regions = orders.select("region_code").distinct().withColumn("span", date_range)
    return regions.select(
        "region_code", F.explode(F.sequence("span.first", "span.last")).alias("day")
    )


def rolling_active_customers(
    shop: Shop, days: int = 30, exclude_unknown: bool = False
) -> DataFrame:
    """Count orders and exact distinct customers over the trailing ``days`` days, per region and calendar day.

    Both are running sums of daily deltas, so the cost does not grow with the window length.
    """
    orders = shop.orders.filter(is_dated() & has_customer(exclude_unknown)).withColumn(
        "day", day_of("order_date")
    )
    cumulative_window = Window.partitionBy("region_code").orderBy("day")
    return (
        _rolling_count_deltas(orders, days)
        .unionByName(
            _regional_calendar(orders).withColumn("shown", F.lit(True)),
            allowMissingColumns=True,
        )
        .groupBy("region_code", "day")
        .agg(
            F.max("shown").alias("shown"),
            coalesce_zero(F.sum(F.sum("orders")).over(cumulative_window)).alias(
                "order_count"
            ),
            coalesce_zero(F.sum(F.sum("customers")).over(cumulative_window)).alias(
                "active_customers"
            ),
        )
        .filter("shown")
        .drop("shown")
    )


def customer_profile(shop: Shop) -> DataFrame:
    """Return one row per customer with their order history, value, quartile, risk flag and category shift."""
    day = day_of("order_date")
    history = shop.orders.groupBy("customer_id").agg(
        F.count("*").alias("order_count"),
        F.min(day).alias("first_order_date"),
        F.max(day).alias("last_order_date"),
        F.bool_and(~is_delivered()).alias("never_delivered"),
        risk_flag(mean_gap_days(day)).alias("risk_flag"),
    )
    ordered_before_registration = F.col("first_order_date") < F.col("registration_date")
    return (
        shop.customers.filter(has_customer())
        .join(history, "customer_id", "left")
        .join(customer_value_quartiles(shop), "customer_id", "left")
        .join(category_shift(shop), "customer_id", "left")
        .select(
            "customer_id",
            coalesce_zero("order_count").alias("order_count"),
            "first_order_date",
            "last_order_date",
            F.coalesce(ordered_before_registration, F.lit(False)).alias(
                "ordered_before_registration"
            ),
            F.coalesce("never_delivered", F.lit(False)).alias("never_delivered"),
            "total_value",
            "quartile_label",
            "risk_flag",
            "category_shift",
        )
    )
