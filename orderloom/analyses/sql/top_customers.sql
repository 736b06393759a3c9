SELECT customer_id, round(amount, 2)::DOUBLE AS total_order_value
FROM {{customer_values}}
ORDER BY 2 DESC, 1
LIMIT 10
