SELECT 1 AS position, 'revenue_by_category' AS analysis, count(*) AS row_count FROM {{revenue_by_category}}
UNION ALL SELECT 2, 'top_customers', count(*) FROM {{top_customers}}
UNION ALL SELECT 3, 'monthly_order_counts', count(*) FROM {{monthly_order_counts}}
UNION ALL SELECT 4, 'customers_never_delivered', count(*) FROM {{customers_never_delivered}}
UNION ALL SELECT 5, 'over_returned_products', count(*) FROM {{over_returned_products}}
UNION ALL SELECT 6, 'category_return_rate', count(*) FROM {{category_return_rate}}
UNION ALL SELECT 7, 'regional_running_revenue', count(*) FROM {{regional_running_revenue}}
UNION ALL SELECT 8, 'product_rank_in_category', count(*) FROM {{product_rank_in_category}}
UNION ALL SELECT 9, 'order_gaps', count(*) FROM {{order_gaps}}
UNION ALL SELECT 10, 'monthly_spend_tiers', count(*) FROM {{monthly_spend_tiers}}
UNION ALL SELECT 11, 'customer_value_quartiles', count(*) FROM {{customer_value_quartiles}}
UNION ALL SELECT 12, 'year_over_year_revenue', count(*) FROM {{year_over_year_revenue}}
UNION ALL SELECT 13, 'category_shift', count(*) FROM {{category_shift}}
UNION ALL SELECT 14, 'revenue_concentration', count(*) FROM {{revenue_concentration}}
UNION ALL SELECT 15, 'cohort_retention', count(*) FROM {{cohort_retention}}
UNION ALL SELECT 16, 'bought_together', count(*) FROM {{bought_together}}
