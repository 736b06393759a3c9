WITH RECURSIVE members AS {{basket_members}},
occurrences AS (
    SELECT order_id, [product_id] AS product_ids FROM members
    UNION ALL
    SELECT order_id, list_append(product_ids, product_id) AS longer
    FROM occurrences JOIN members USING (order_id)
    WHERE product_id > product_ids[-1]
    QUALIFY count(*) OVER (PARTITION BY longer) >= 10
)
SELECT product_ids, len(product_ids)::INTEGER AS set_size, count(*) AS order_count
FROM occurrences
WHERE len(product_ids) > 1
GROUP BY 1
