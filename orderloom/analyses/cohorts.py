"""Cohort analysis: customers grouped by registration month and tracked over subsequent months."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.analyses.totals import all_orders_with_revenue
from orderloom.functions.dates import month_label, month_of, calendar_months_between
from orderloom.functions.money import round_money, percent, rounded_divide
from orderloom.functions.rules import has_customer, has_named_customer, is_dated
from orderloom.model import Shop


def _customer_cohorts(shop: Shop) -> DataFrame:
    registered = shop.customers.filter(F.col("registration_date").isNotNull())
    return registered.select(
        "customer_id", month_of("registration_date").alias("cohort")
    )


def cohort_retention(
    shop: Shop, horizon: int = 3, exclude_unknown: bool = False
) -> DataFrame:
    """Count each cohort's customers who ordered in the registration month and each of the next ``horizon`` months.

    Percentages are relative to the full cohort. Cohorts with no orders are omitted. Orders are pre-aggregated to one
    set of months per customer, which avoids a distinct count after the join.
    """
    offsets = range(horizon + 1)
    active_months = (
        shop.orders.filter(has_customer(exclude_unknown))
        .select("customer_id", month_of("order_date").alias("month"))
        .distinct()
        .groupBy("customer_id")
        .agg(F.collect_list("month").alias("months"))
    )
    return (
        _customer_cohorts(shop)
        .join(active_months, "customer_id", "left")
        .groupBy("cohort")
        .agg(
            F.count("*").alias("cohort_customers"),
            F.count("months").alias("buyers"),
            *[
                F.count_if(F.array_contains("months", F.add_months("cohort", k))).alias(
                    f"month_{k}"
                )
                for k in offsets
            ],
        )
        .filter(F.col("buyers") > 0)
        .select(
            month_label("cohort").alias("cohort_month"),
            "cohort_customers",
            *[f"month_{k}" for k in offsets],
            *[
                percent(F.col(f"month_{k}"), F.col("cohort_customers")).alias(
                    f"retention_{k}_pct"
                )
                for k in offsets
            ],
        )
        .orderBy("cohort_month")
    )


def cohort_value_matrix(shop: Shop) -> DataFrame:
    """Return buyers, revenue and cumulative revenue per member, by named-customer cohort and month offset."""
    members = _customer_cohorts(shop).filter(has_named_customer())
    cohort_sizes = members.groupBy("cohort").agg(F.count("*").alias("cohort_customers"))
    cumulative_window = Window.partitionBy("cohort").orderBy("month_offset")
    return (
        all_orders_with_revenue(shop)
        .filter(is_dated() & has_named_customer())
        .groupBy("customer_id", month_of("order_date").alias("month"))
        .agg(F.sum("revenue").alias("amount"))
        .join(members, "customer_id")
        .filter(F.col("month") >= F.col("cohort"))
        .groupBy(
            "cohort", calendar_months_between("cohort", "month").alias("month_offset")
        )
        .agg(F.count("*").alias("active_customers"), F.sum("amount").alias("amount"))
        .join(cohort_sizes, "cohort")
        .withColumn("amount_so_far", F.sum("amount").over(cumulative_window))
        .select(
            month_label("cohort").alias("cohort_month"),
            "month_offset",
            "cohort_customers",
            "active_customers",
            round_money("amount").alias("revenue"),
            rounded_divide(F.col("amount_so_far"), F.col("cohort_customers")).alias(
                "cumulative_value"
            ),
        )
    )
