SELECT order_id, customer_id, lag(order_id) OVER repeats AS previous_order_id,
       (epoch_us(order_date) - epoch_us(lag(order_date) OVER repeats)) // 1000000 AS seconds_apart
FROM wh_orders
JOIN (SELECT order_id, list_sort(list(DISTINCT product_id)) AS basket FROM wh_order_items GROUP BY 1) USING (order_id)
WHERE order_date IS NOT NULL AND customer_id NOT IN ('', 'UNKNOWN_CUSTOMER')
WINDOW repeats AS (PARTITION BY customer_id, basket ORDER BY order_date, order_id)
QUALIFY order_date <= lag(order_date) OVER repeats + INTERVAL 600 SECOND
