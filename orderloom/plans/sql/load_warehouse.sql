WITH offered AS (
    SELECT 'customers' AS table_name, customer_id AS id, true AS linked FROM wh_customers
    UNION ALL SELECT 'products', product_id, true FROM wh_products
    UNION ALL SELECT 'orders', order_id, nullif(customer_id, '') IN (SELECT customer_id FROM wh_customers)
        FROM wh_orders
    UNION ALL SELECT 'order_items', item_id, nullif(order_id, '') IN (SELECT order_id FROM wh_orders)
        AND nullif(product_id, '') IN (SELECT product_id FROM wh_products) FROM wh_order_items
), checks AS (
    SELECT table_name, count(bad_key) AS rows_offered, count(*) FILTER (bad_key) AS bad_key_rows,
           count(bad_key) FILTER (linked IS NOT TRUE) AS bad_link_rows
    FROM (SELECT unnest(['customers', 'products', 'orders', 'order_items']) AS table_name)
    LEFT JOIN (
        SELECT *, coalesce(id, '') = '' OR count(*) OVER (PARTITION BY table_name, id) > 1 AS bad_key FROM offered
    ) USING (table_name)
    GROUP BY 1
)
SELECT *, sum(bad_key_rows + bad_link_rows) OVER () = 0 AS loaded, if(loaded, rows_offered, 0) AS rows_stored
FROM checks
