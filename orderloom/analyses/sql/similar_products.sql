WITH buyers AS (
    SELECT product_id, customer_id, count(*) OVER (PARTITION BY product_id) AS size
    FROM {{ordered_lines}}
    WHERE quantity > 0 AND customer_id NOT IN ('', 'UNKNOWN_CUSTOMER')
    GROUP BY 1, 2
    QUALIFY size >= 5
)
SELECT one.product_id AS product_id_a, other.product_id AS product_id_b,
       count(*) / (one.size + other.size - count(*)) AS similarity
FROM buyers one JOIN buyers other USING (customer_id)
WHERE one.product_id < other.product_id
GROUP BY 1, 2, one.size, other.size
HAVING similarity >= 0.3
