"""Approximate analyses using fixed-size, mergeable sketches, which trade a small error for a much cheaper job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.analyses.periods import calendar_periods
from orderloom.analyses.totals import all_orders_with_revenue, customer_revenue
from orderloom.functions.dates import day_of, month_label, month_of
from orderloom.functions.money import round_money
from orderloom.functions.rules import has_customer, is_dated
from orderloom.model import Shop
from orderloom.sources.scratch import checkpoint
from orderloom.sources.tables import overwrite_table

# 2^14 HyperLogLog registers: at most 16 kB per sketch, with a standard error of 0.8%.
_SKETCH_BITS = 14

# A percentile's relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2_000


def daily_customer_sketches(shop: Shop, exclude_unknown: bool = False) -> DataFrame:
    """Return the number of ``orders`` and a HyperLogLog ``sketch`` of their customers for each day."""
    return (
        shop.orders.filter(is_dated() & has_customer(exclude_unknown))
        .groupBy(day_of("order_date").alias("day"))
        .agg(
            F.count("*").alias("orders"),
            F.hll_sketch_agg("customer_id", _SKETCH_BITS).alias("sketch"),
        )
    )


def approx_unique_customers(sketches: DataFrame) -> DataFrame:
    """Roll up :func:`daily_customer_sketches` into orders and estimated customers per day, week, month and overall."""
    null_date = F.lit(None).cast("date")
    overall = F.struct(
        F.lit("all").alias("report_type"),
        null_date.alias("start_date"),
        null_date.alias("end_date"),
    )
    return (
        sketches.select(
            "orders",
            "sketch",
            F.inline(F.array_append(calendar_periods("day"), overall)),
        )
        .groupBy("report_type", "start_date")
        .agg(
            F.sum("orders").alias("order_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_customers"),
        )
    )


def approx_order_value_percentiles(shop: Shop) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order value per region and month."""
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx(
        F.col("revenue").cast("double"), list(percentiles.values()), _RANK_ACCURACY
    )
    return (
        all_orders_with_revenue(shop)
        .groupBy("region_code", month_of("order_date").alias("month"))
        .agg(
            F.count("*").alias("order_count"),
            *[estimates[i].alias(name) for i, name in enumerate(percentiles)],
        )
        .withColumn("month", month_label("month"))
    )


def approx_value_quartiles(
    shop: Shop, cutoffs_path: str, exclude_unknown: bool = False
) -> DataFrame:
    """Assign each customer a value quartile using three approximate cutoffs, avoiding a global sort.

    The cutoffs are written to ``cutoffs_path`` so that new customers can be classified without a rerun. Each is
    the inclusive upper bound of its quartile.
    """
    customers = checkpoint(customer_revenue(shop, exclude_unknown))
    revenue = F.col("revenue").cast("double")
    cutoffs_df = customers.agg(
        F.percentile_approx(revenue, [0.75, 0.5, 0.25], _RANK_ACCURACY).alias("cutoffs")
    )
    cutoffs = overwrite_table(cutoffs_df, cutoffs_path).first().cutoffs or []
    quartile = sum(((revenue <= cutoff).cast("int") for cutoff in cutoffs), F.lit(1))
    return customers.select(
        "customer_id",
        round_money("revenue").alias("total_value"),
        quartile.alias("quartile"),
    )
