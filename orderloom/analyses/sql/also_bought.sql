SELECT a AS product_id, (row_number() OVER (PARTITION BY a ORDER BY together DESC, b))::INTEGER AS position,
       b AS other_product_id, together AS times_bought_together
FROM {{pair_counts}}
QUALIFY position <= 5
