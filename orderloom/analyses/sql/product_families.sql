WITH RECURSIVE links AS MATERIALIZED (
    SELECT a, b FROM {{pairs_with_supports}} WHERE together >= 3 AND 20 * together >= with_a + with_b - together
), reached AS (
    SELECT product_id, product_id AS origin FROM wh_order_items
    UNION
    SELECT b, origin FROM reached JOIN links ON a = product_id WHERE origin < b
)
SELECT product_id, min(origin) AS family_id, count(*) OVER (PARTITION BY min(origin)) AS family_size
FROM reached
GROUP BY 1
