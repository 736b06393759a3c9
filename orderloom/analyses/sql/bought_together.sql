SELECT one.product_name AS product_a, other.product_name AS product_b, together AS times_bought_together
FROM {{pair_counts}}, wh_products one, wh_products other
WHERE a < b AND a = one.product_id AND b = other.product_id
ORDER BY together DESC, a, b
LIMIT 50
