WITH lines AS {{clean_order_items}}
SELECT 'orders.customer_id' AS relation, order_id AS child_key, customer_id AS missing_key
FROM {{clean_orders}} ANTI JOIN {{clean_customers}} USING (customer_id)
UNION ALL SELECT 'order_items.order_id', item_id, order_id FROM lines ANTI JOIN raw_orders USING (order_id)
UNION ALL SELECT 'order_items.product_id', item_id, product_id FROM lines ANTI JOIN raw_products USING (product_id)
