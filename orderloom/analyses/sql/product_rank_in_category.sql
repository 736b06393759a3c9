SELECT category, product_name, round(amount, 2)::DOUBLE AS total_revenue,
       dense_rank() OVER best_first AS rank_in_category
FROM {{product_units}}
WINDOW best_first AS (PARTITION BY category ORDER BY amount DESC)
