WITH names(table_name, column_name) AS (
    SELECT 'customers', unnest(['customer_id', 'customer_name', 'email', 'registration_date', 'customer_type'])
    UNION ALL SELECT 'products', unnest(['product_id', 'product_name', 'category', 'subcategory', 'cost_price'])
    UNION ALL SELECT 'orders', unnest(['order_id', 'customer_id', 'order_date', 'status', 'region_code'])
    UNION ALL SELECT 'order_items',
        unnest(['item_id', 'order_id', 'product_id', 'quantity', 'unit_price', 'discount_percent'])
), cells(table_name, column_name, cell) AS (
    SELECT 'customers', * FROM (UNPIVOT (SELECT coalesce(COLUMNS(*), '') FROM raw_customers) ON COLUMNS(*))
    UNION ALL SELECT 'products', * FROM (UNPIVOT (SELECT coalesce(COLUMNS(*), '') FROM raw_products) ON COLUMNS(*))
    UNION ALL SELECT 'orders', * FROM (UNPIVOT (SELECT coalesce(COLUMNS(*), '') FROM raw_orders) ON COLUMNS(*))
    UNION ALL SELECT 'order_items', *
        FROM (UNPIVOT (SELECT coalesce(COLUMNS(*), '') FROM raw_order_items) ON COLUMNS(*))
)
SELECT table_name, column_name, count(cell) AS row_count, count(*) FILTER (cell = '') AS missing_count,
       count(DISTINCT nullif(cell, '')) AS distinct_count,
       count(*) FILTER (regexp_matches(cell, '^[\s\v\x85\pZ]|[\s\v\x85\pZ]$')) AS padded_count,
       max(length(nullif(cell, '')))::INTEGER AS max_length
FROM names LEFT JOIN cells USING (table_name, column_name)
GROUP BY 1, 2
