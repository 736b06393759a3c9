SELECT customer_type, category, count(*) AS line_count, sum(quantity)::BIGINT AS net_units
FROM {{ordered_lines}} JOIN wh_customers USING (customer_id) JOIN wh_products USING (product_id)
WHERE status = 'DELIVERED' AND year(order_date) >= 2024
GROUP BY 1, 2
