SELECT a AS product_id_a, b AS product_id_b, together AS approx_count
FROM {{pairs_with_supports}}
WHERE a < b AND 1000 * together >= all_baskets
