SELECT * FROM (SELECT DISTINCT * FROM {{clean_orders}})
QUALIFY count(order_id) OVER (PARTITION BY order_id) = 1
