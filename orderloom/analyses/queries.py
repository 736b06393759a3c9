"""Entry points that run each analysis on a snapshot folder's warehouse. Output tables are written to scratch space."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderloom.analyses import (
    audits,
    baskets,
    centrality,
    cohorts,
    customer_activity,
    customer_value,
    estimates,
    health,
    identity,
    periods,
    products,
    sales,
    sequences,
    similarity,
)
from orderloom.analyses.periods import Period
from orderloom.sources.scratch import scratch_folder
from orderloom.sources.snapshot import order_arrivals, warehouse
from orderloom.sources.tables import overwrite_table, overwrite_partitioned_table

MARCH_2025 = Period("monthly", date(2025, 3, 1), date(2025, 3, 31))


def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return net revenue per product category, excluding cancelled orders."""
    return sales.revenue_by_category(warehouse(spark, folder))


def monthly_order_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count orders per month over the twelve months up to the latest order."""
    return sales.monthly_order_counts(warehouse(spark, folder))


def regional_running_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily net revenue and its running total per region."""
    return sales.regional_running_revenue(warehouse(spark, folder))


def year_over_year_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Compare monthly net revenue with the value twelve rows earlier."""
    return sales.year_over_year_revenue(warehouse(spark, folder))


def calendar_year_over_year_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Compare monthly net revenue with the same calendar month of the previous year, regardless of missing months."""
    return sales.year_over_year_revenue(warehouse(spark, folder), align="calendar")


def revenue_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate net revenue, orders and customers by month, region and category, with all subtotals."""
    return sales.revenue_cube(warehouse(spark, folder))


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile gross sales to net revenue for each month."""
    return sales.revenue_reconciliation(warehouse(spark, folder))


def subcategory_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Return net revenue, cost of goods and margin per subcategory."""
    return sales.subcategory_margin(warehouse(spark, folder))


def order_line_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the denormalized order line fact table, partitioned by month."""
    path = f"{scratch_folder(spark, 'analysis')}/order_line_fact"
    return overwrite_partitioned_table(
        sales.order_line_fact(warehouse(spark, folder)), path, "order_month"
    )


def over_returned_products(spark: SparkSession, folder: str) -> DataFrame:
    """Find products with more units returned than purchased."""
    return products.over_returned_products(warehouse(spark, folder))


def category_return_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute returned units as a percentage of purchased plus returned units per category."""
    return products.category_return_rate(warehouse(spark, folder))


def product_rank_in_category(spark: SparkSession, folder: str) -> DataFrame:
    """Rank sold products by net revenue within each category."""
    return products.product_rank_in_category(warehouse(spark, folder))


def weekly_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three products by net revenue for each week."""
    return products.weekly_top_products(warehouse(spark, folder))


def product_year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each product's monthly net revenue with the same month of the previous year."""
    return products.product_year_over_year(warehouse(spark, folder))


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten customers by lifetime net revenue."""
    return customer_value.top_customers(warehouse(spark, folder))


def top_named_customers_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten highest-value named customers in each region."""
    return customer_value.top_named_customers_by_region(warehouse(spark, folder))


def monthly_spend_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Count customers per month and spend tier."""
    return customer_value.monthly_spend_tiers(warehouse(spark, folder))


def spend_tier_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Return month-to-month customer transitions between spend tiers."""
    return customer_value.spend_tier_transitions(warehouse(spark, folder))


def customer_value_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Assign customers to quartiles by lifetime net revenue."""
    return customer_value.customer_value_quartiles(warehouse(spark, folder))


def revenue_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Return customers by descending net revenue, with the cumulative share of total revenue."""
    return customer_value.revenue_concentration(warehouse(spark, folder))


def rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score named customers by recency, frequency and monetary value (net spend) quartiles."""
    return customer_value.rfm_scores(warehouse(spark, folder))


def customers_never_delivered(spark: SparkSession, folder: str) -> DataFrame:
    """Find customers who have ordered but never had an order delivered."""
    return customer_activity.customers_never_delivered(warehouse(spark, folder))


def order_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the days between each customer's consecutive orders, with the At Risk flag."""
    return customer_activity.order_gaps(warehouse(spark, folder))


def category_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Return the categories of each customer's first and latest order lines."""
    return customer_activity.category_shift(warehouse(spark, folder))


def rolling_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct customers over a trailing 30-day window, per region and day."""
    return customer_activity.rolling_active_customers(warehouse(spark, folder))


def customer_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the profile table with each customer's history, value, risk and category shift."""
    path = f"{scratch_folder(spark, 'analysis')}/customer_profile"
    return overwrite_table(
        customer_activity.customer_profile(warehouse(spark, folder)), path
    )


def customer_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group accounts that likely belong to the same person."""
    return identity.customer_identity_groups(warehouse(spark, folder))


def category_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Find category purchase sequences shared by at least 5% of customers."""
    return sequences.category_sequences(warehouse(spark, folder))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Count each cohort's customers who ordered in their registration month and in each of the next three."""
    return cohorts.cohort_retention(warehouse(spark, folder))


def cohort_value_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cohort's buyers and revenue across all subsequent months."""
    return cohorts.cohort_value_matrix(warehouse(spark, folder))


def period_report(
    spark: SparkSession, folder: str, period: Period = MARCH_2025
) -> DataFrame:
    """Write and return a period's order, customer and period-over-period revenue metrics; also write top products."""
    return periods.store_period_report(
        warehouse(spark, folder), period, scratch_folder(spark, "report")
    )


def period_top_products(
    spark: SparkSession, folder: str, period: Period = MARCH_2025
) -> DataFrame:
    """Return a period's top three products by net revenue."""
    return periods.period_top_products(warehouse(spark, folder), period)


def period_report_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return the period report for every day, week and month with at least one order."""
    return periods.period_report_series(warehouse(spark, folder))


def returns_matched_to_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Match each return line to its most likely original purchase."""
    return audits.returns_matched_to_purchases(warehouse(spark, folder))


def price_outlier_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Find order lines priced at more than five times, or less than a fifth of, their product's median."""
    return audits.price_outlier_lines(warehouse(spark, folder))


def double_submitted_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate orders with the same customer and basket placed within ten minutes."""
    return audits.double_submitted_orders(warehouse(spark, folder))


def rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows that pass key constraints but violate data quality rules and distort analyses."""
    return health.rule_violations(warehouse(spark, folder))


def order_arrival_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distribution of days between order date and arrival."""
    return health.order_arrival_delays(
        warehouse(spark, folder).orders, order_arrivals(spark, folder)
    )


def bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fifty product pairs that co-occur in the most orders."""
    return baskets.bought_together(warehouse(spark, folder))


def also_bought(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most frequently co-purchased products for each product."""
    return baskets.also_bought(warehouse(spark, folder))


def basket_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return association rules for products that co-occur in at least three orders."""
    return baskets.basket_rules(warehouse(spark, folder))


def approx_frequent_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find product pairs that occur in at least 0.1% of orders."""
    return baskets.approx_frequent_pairs(warehouse(spark, folder))


def frequent_product_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Find frequent itemsets of any size that occur in at least ten orders."""
    return baskets.frequent_product_sets(warehouse(spark, folder))


def product_families(spark: SparkSession, folder: str) -> DataFrame:
    """Group products into connected components over strong co-purchase edges."""
    return baskets.product_families(warehouse(spark, folder))


def product_centrality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph."""
    return centrality.product_centrality(warehouse(spark, folder))


def similar_products(spark: SparkSession, folder: str) -> DataFrame:
    """Find similar product pairs by the Jaccard similarity of their buyer sets."""
    return similarity.similar_products(warehouse(spark, folder))


def approx_unique_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Write daily sketches and use them to estimate distinct customers per day, week, month and overall."""
    path = f"{scratch_folder(spark, 'analysis')}/daily_sketches"
    return estimates.approx_unique_customers(
        overwrite_table(
            estimates.daily_customer_sketches(warehouse(spark, folder)), path
        )
    )


def approx_order_value_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate order value percentiles per region and month."""
    return estimates.approx_order_value_percentiles(warehouse(spark, folder))


def approx_value_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Assign customers to value quartiles using approximate cutoffs, which are written to scratch space."""
    return estimates.approx_value_quartiles(
        warehouse(spark, folder), f"{scratch_folder(spark, 'analysis')}/cutoffs"
    )
