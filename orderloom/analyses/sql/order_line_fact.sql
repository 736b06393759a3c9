SELECT item_id, order_id, product_id, customer_id, order_date, strftime(order_date, '%Y-%m') AS order_month, status,
       region_code, customer_type, category, quantity, amount AS line_revenue
FROM {{priced_lines}}
LEFT JOIN wh_orders USING (order_id)
LEFT JOIN wh_customers USING (customer_id)
LEFT JOIN wh_products USING (product_id)
