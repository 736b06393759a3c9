WITH pauses AS (
    SELECT customer_id, order_date,
           order_date > lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) + INTERVAL 30 MINUTE
               AS paused
    FROM wh_orders
    WHERE order_date IS NOT NULL AND customer_id NOT IN ('', 'UNKNOWN_CUSTOMER')
)
SELECT customer_id, min(order_date) AS session_start, max(order_date) AS session_end, count(*) AS order_count
FROM (SELECT *, count(*) FILTER (paused) OVER (PARTITION BY customer_id ORDER BY order_date) AS session FROM pauses)
GROUP BY customer_id, session
