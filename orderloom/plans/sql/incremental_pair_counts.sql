WITH members AS (
    SELECT false AS merged, order_id, product_id FROM wh_order_items
    UNION
    SELECT true, order_id, product_id FROM {{merged_order_items}}
)
SELECT one.product_id AS product_id_a, other.product_id AS product_id_b, count(*) FILTER (NOT merged) AS old_count,
       count(*) FILTER (merged) AS new_count
FROM members one JOIN members other USING (merged, order_id)
WHERE one.product_id < other.product_id
GROUP BY 1, 2
HAVING old_count <> new_count
