WITH counts(table_name, accepted, known, unchanged, offered, held) AS (
    SELECT 'customers', count(*), count(h.customer_id), count(*) FILTER (a IS NOT DISTINCT FROM h),
           (SELECT count(*) FROM {{clean_customers}}), (SELECT count(*) FROM wh_customers)
    FROM {{sound_customers}} a LEFT JOIN wh_customers h USING (customer_id)
    UNION ALL
    SELECT 'products', count(*), count(h.product_id), count(*) FILTER (a IS NOT DISTINCT FROM h),
           (SELECT count(*) FROM raw_products), (SELECT count(*) FROM wh_products)
    FROM {{sound_products}} a LEFT JOIN wh_products h USING (product_id)
    UNION ALL
    SELECT 'orders', count(*), count(h.order_id), count(*) FILTER (a IS NOT DISTINCT FROM h),
           (SELECT count(*) FROM raw_orders), (SELECT count(*) FROM wh_orders)
    FROM {{accepted_orders}} a LEFT JOIN wh_orders h USING (order_id)
    UNION ALL
    SELECT 'order_items', count(*), count(h.item_id), count(*) FILTER (a IS NOT DISTINCT FROM h),
           (SELECT count(*) FROM raw_order_items), (SELECT count(*) FROM wh_order_items)
    FROM {{accepted_order_items}} a LEFT JOIN wh_order_items h USING (item_id)
)
SELECT table_name, accepted - known AS inserted, known - unchanged AS updated, unchanged,
       offered - accepted AS rejected, held + accepted - known AS rows_after
FROM counts
