"""Registry of analyses by name, used by jobs and the CLI."""

from collections.abc import Callable

from pyspark.sql import DataFrame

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
from orderloom.model import Shop

Analysis = Callable[[Shop], DataFrame]


def _index_by_name(*analyses: Analysis) -> dict[str, Analysis]:
    return {analysis.__name__: analysis for analysis in analyses}


# The sixteen analyses published after every load, in their standard order.
STANDARD_ANALYSES = _index_by_name(
    sales.revenue_by_category,
    customer_value.top_customers,
    sales.monthly_order_counts,
    customer_activity.customers_never_delivered,
    products.over_returned_products,
    products.category_return_rate,
    sales.regional_running_revenue,
    products.product_rank_in_category,
    customer_activity.order_gaps,
    customer_value.monthly_spend_tiers,
    customer_value.customer_value_quartiles,
    sales.year_over_year_revenue,
    customer_activity.category_shift,
    customer_value.revenue_concentration,
    cohorts.cohort_retention,
    baskets.bought_together,
)

ANALYSES = STANDARD_ANALYSES | _index_by_name(
    sales.revenue_cube,
    sales.revenue_reconciliation,
    sales.subcategory_margin,
    sales.order_line_fact,
    periods.period_report_series,
    products.weekly_top_products,
    products.product_year_over_year,
    customer_value.top_named_customers_by_region,
    customer_value.spend_tier_transitions,
    customer_value.rfm_scores,
    customer_activity.rolling_active_customers,
    customer_activity.customer_profile,
    identity.customer_identity_groups,
    sequences.category_sequences,
    cohorts.cohort_value_matrix,
    audits.returns_matched_to_purchases,
    audits.price_outlier_lines,
    audits.double_submitted_orders,
    health.rule_violations,
    baskets.also_bought,
    baskets.basket_rules,
    baskets.approx_frequent_pairs,
    baskets.frequent_product_sets,
    baskets.product_families,
    centrality.product_centrality,
    similarity.similar_products,
    estimates.approx_order_value_percentiles,
)

# Outputs as large as the order lines table are written partitioned by a column.
PARTITION_COLUMNS = {"order_line_fact": "order_month"}
