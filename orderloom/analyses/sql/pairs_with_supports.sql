WITH supports AS (SELECT product_id, count(*) AS baskets FROM {{basket_members}} GROUP BY 1)
SELECT a, b, together, one.baskets AS with_a, other.baskets AS with_b,
       (SELECT count(DISTINCT order_id) FROM wh_order_items) AS all_baskets
FROM {{pair_counts}}, supports one, supports other
WHERE a = one.product_id AND b = other.product_id
