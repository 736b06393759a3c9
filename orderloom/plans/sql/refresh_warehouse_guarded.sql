WITH c AS {{clean_customers}}, p AS {{clean_products}}, o AS {{clean_orders}},
offered AS (
    SELECT 'customers' AS table_name, customer_id AS id, true AS linked FROM c
    UNION ALL SELECT 'products', product_id, true FROM p
    UNION ALL SELECT 'orders', order_id, customer_id IN (SELECT customer_id FROM c) FROM o
    UNION ALL SELECT 'order_items', item_id,
        order_id IN (SELECT order_id FROM o) AND product_id IN (SELECT product_id FROM p) FROM {{clean_order_items}}
), held AS (
    SELECT 'customers' AS table_name, count(*) AS rows_before FROM wh_customers
    UNION ALL SELECT 'products', count(*) FROM wh_products
    UNION ALL SELECT 'orders', count(*) FROM wh_orders
    UNION ALL SELECT 'order_items', count(*) FROM wh_order_items
), checks AS (
    SELECT table_name, rows_before, count(bad) AS rows_offered, count(*) FILTER (bad) AS violating_rows
    FROM held LEFT JOIN (
        SELECT *, id IS NULL OR linked IS NOT TRUE OR count(*) OVER (PARTITION BY table_name, id) > 1 AS bad
        FROM offered
    ) USING (table_name)
    GROUP BY 1, 2
)
SELECT *, if(sum(violating_rows) OVER () = 0, 'replaced', 'refused') AS outcome,
       if(outcome = 'replaced', rows_offered, rows_before) AS rows_after
FROM checks
