SELECT order_date::DATE - days_back::INTEGER AS window_start, window_start + 6 AS window_end, region_code,
       count(*) AS order_count, count(*) FILTER (status = 'CANCELLED') AS cancelled_count,
       count(*) FILTER (customer_id = 'UNKNOWN_CUSTOMER') AS anonymous_count
FROM wh_orders, range(7) offsets(days_back)
WHERE order_date IS NOT NULL
GROUP BY 1, 3
