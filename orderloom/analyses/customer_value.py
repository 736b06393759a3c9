"""Customer value analyses: rankings, spend tiers, quartiles and revenue concentration.

All anonymous orders are assigned to the placeholder customer, which therefore tends to rank first. Pass
``exclude_unknown=True`` to exclude it.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.analyses.totals import (
    all_orders_with_revenue,
    customer_revenue,
    monthly_customer_revenue,
    orders_with_lines,
)
from orderloom.functions.dates import day_of, month_label
from orderloom.functions.money import round_money, percent
from orderloom.functions.rules import (
    HIGH_SPEND,
    MEDIUM_SPEND,
    has_named_customer,
    is_dated,
    spend_tier,
)
from orderloom.model import Shop
from orderloom.operators.ordering import (
    ntile,
    top_per_group,
    with_position,
    with_running_total,
)

# Quartile labels, from highest to lowest customer value.
QUARTILE_LABELS = ["Platinum", "Gold", "Silver", "Bronze"]

INACTIVE = "Inactive"


def top_customers(shop: Shop, n: int = 10, exclude_unknown: bool = False) -> DataFrame:
    """Return the top ``n`` customers by lifetime net revenue, ranked after rounding to cents."""
    return (
        customer_revenue(shop, exclude_unknown)
        .select("customer_id", round_money("revenue").alias("total_order_value"))
        .orderBy(F.desc("total_order_value"), "customer_id")
        .limit(n)
    )


def top_named_customers_by_region(shop: Shop, n: int = 10) -> DataFrame:
    """Return each region's top ``n`` customers by revenue in that region, excluding the placeholder customer."""
    customer_totals = (
        orders_with_lines(shop)
        .filter(has_named_customer())
        .groupBy("region_code", "customer_id")
        .agg(round_money(F.sum("revenue")).alias("total_order_value"))
    )
    top = top_per_group(
        customer_totals, "region_code", [F.desc("total_order_value"), "customer_id"], n
    )
    return top.select("region_code", "position", "customer_id", "total_order_value")


def monthly_spend_tiers(
    shop: Shop,
    medium: int = MEDIUM_SPEND,
    high: int = HIGH_SPEND,
    exclude_unknown: bool = False,
) -> DataFrame:
    """Count customers per month and spend tier: above ``high``, from ``medium`` to ``high``, or below ``medium``."""
    return (
        monthly_customer_revenue(shop, exclude_unknown)
        .groupBy(
            "month",
            spend_tier(F.col("revenue"), medium, high).alias("revenue_category"),
        )
        .agg(F.count("*").alias("customer_count"))
        .withColumn("month", month_label("month"))
        .orderBy("month", "revenue_category")
    )


def _tier_transitions(active_months: DataFrame) -> DataFrame:
    """Emit a transition into each active customer month, plus one to ``Inactive`` if the next month is missing."""
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    next_month = F.add_months("month", 1)
    was_active = F.lag(next_month).over(customer_window) == F.col("month")
    lag_lead_cols = {
        "from_tier": F.when(was_active, F.lag("tier").over(customer_window)).otherwise(
            INACTIVE
        ),
        "stays_active": F.lead("month").over(customer_window).eqNullSafe(next_month),
    }
    to_current = F.struct("month", "from_tier", F.col("tier").alias("to_tier"))
    to_inactive = F.struct(
        next_month.alias("month"),
        F.col("tier").alias("from_tier"),
        F.lit(INACTIVE).alias("to_tier"),
    )
    transitions = F.when(F.col("stays_active"), F.array(to_current)).otherwise(
        F.array(to_current, to_inactive)
    )
    return active_months.withColumns(lag_lead_cols).select(F.inline(transitions))


def spend_tier_transitions(shop: Shop, exclude_unknown: bool = False) -> DataFrame:
    """Count customers per month and spend tier transition. Customers are ``Inactive`` in months without order lines."""
    active_months = (
        monthly_customer_revenue(shop, exclude_unknown)
        .filter(F.col("month").isNotNull())
        .select("customer_id", "month", spend_tier(F.col("revenue")).alias("tier"))
    )
    # Transitions into the first month and out of the last are unobserved. The window has at most 15 rows per month.
    all_rows = Window.partitionBy()
    is_observed = (F.col("month") > F.min("month").over(all_rows)) & (
        F.col("month") < F.max("month").over(all_rows)
    )
    return (
        _tier_transitions(active_months)
        .groupBy("month", "from_tier", "to_tier")
        .agg(F.count("*").alias("customer_count"))
        .withColumn("observed", is_observed)
        .filter("observed")
        .select(
            month_label("month").alias("month"),
            "from_tier",
            "to_tier",
            "customer_count",
        )
    )


def customer_value_quartiles(shop: Shop, exclude_unknown: bool = False) -> DataFrame:
    """Assign customers to equal-sized quartiles by descending lifetime net revenue."""
    ranked = with_position(
        customer_revenue(shop, exclude_unknown), [F.desc("revenue"), "customer_id"]
    )
    return ranked.withColumn(
        "quartile", ntile(F.col("position"), F.col("row_count"), 4)
    ).select(
        "customer_id",
        round_money("revenue").alias("total_value"),
        F.col("quartile").cast("long"),
        F.get(F.lit(QUARTILE_LABELS), F.col("quartile") - 1).alias("quartile_label"),
    )


def revenue_concentration(shop: Shop, exclude_unknown: bool = False) -> DataFrame:
    """Return customers by descending net revenue, with the running total and its percentage of the grand total.

    The percentage ends at 100, but exceeds it in earlier rows if some customers have negative net revenue.
    """
    customers = customer_revenue(shop, exclude_unknown).withColumnRenamed(
        "revenue", "amount"
    )
    return with_running_total(
        customers, [F.desc("amount"), "customer_id"], "amount"
    ).select(
        "customer_id",
        round_money("amount").alias("revenue"),
        round_money("running_total").alias("cumulative_revenue"),
        percent(F.col("running_total"), F.col("grand_total")).alias(
            "cumulative_percent"
        ),
    )


def rfm_measures(shop: Shop) -> DataFrame:
    """Return each named customer's ``recency_days``, ``frequency`` and unrounded ``monetary`` value over dated orders.

    Recency is relative to the latest of all these orders, not the current date.
    """
    is_eligible = is_dated() & has_named_customer()
    latest_day = (
        shop.orders.filter(is_eligible).agg(F.max(day_of("order_date"))).scalar()
    )
    return (
        all_orders_with_revenue(shop)
        .filter(is_eligible)
        .groupBy("customer_id")
        .agg(
            F.max(day_of("order_date")).alias("last_day"),
            F.count("*").alias("frequency"),
            F.sum("revenue").alias("monetary"),
        )
        .select(
            "customer_id",
            F.datediff(latest_day, "last_day").alias("recency_days"),
            "frequency",
            "monetary",
        )
    )


def rfm_scores(shop: Shop) -> DataFrame:
    """Return each named customer's recency, frequency and net spend quartiles, where 1 is best.

    The three measures have the same row count, so they are unpivoted and ranked in a single sort.
    """
    sort_keys = {
        "r_quartile": F.col("recency_days"),
        "f_quartile": -F.col("frequency"),
        "m_quartile": -F.col("monetary"),
    }
    measures = rfm_measures(shop)
    unpivoted = measures.select(
        "*", F.posexplode(F.array(*sort_keys.values())).alias("list", "score")
    )
    ranked = with_position(
        unpivoted.withColumn("monetary", round_money("monetary")),
        ["list", "score", "customer_id"],
    )
    customer_count = (F.col("row_count") / len(sort_keys)).cast("long")
    return (
        ranked.withColumn(
            "quartile",
            ntile(
                F.col("position") - F.col("list") * customer_count, customer_count, 4
            ),
        )
        .groupBy(measures.columns)
        .agg(
            *[
                F.max(F.when(F.col("list") == i, F.col("quartile"))).alias(name)
                for i, name in enumerate(sort_keys)
            ]
        )
    )
