SELECT table_name, nullif(id, '') AS key_value, count(*) AS row_count
FROM (
    SELECT 'customers' AS table_name, customer_id AS id FROM raw_customers
    UNION ALL SELECT 'products', product_id FROM raw_products
    UNION ALL SELECT 'orders', order_id FROM raw_orders
    UNION ALL SELECT 'order_items', item_id FROM raw_order_items
)
GROUP BY 1, 2
HAVING key_value IS NULL OR row_count > 1
