WITH RECURSIVE purchases AS MATERIALIZED (
    SELECT DISTINCT customer_id, category, order_date::DATE AS day
    FROM {{ordered_lines}} JOIN wh_products USING (product_id)
    WHERE quantity > 0 AND day IS NOT NULL AND category IS NOT NULL AND customer_id NOT IN ('', 'UNKNOWN_CUSTOMER')
), followed AS (
    SELECT customer_id, [category] AS categories, min(day) AS reached FROM purchases GROUP BY 1, 2
    UNION ALL
    SELECT customer_id, list_append(categories, category), min(day)
    FROM followed JOIN purchases USING (customer_id)
    WHERE day > reached AND len(categories) < 4
    GROUP BY 1, 2
)
SELECT categories, count(*) AS customer_count
FROM followed
WHERE len(categories) > 1
GROUP BY 1
HAVING 20 * count(*) >= (SELECT count(DISTINCT customer_id) FROM purchases)
