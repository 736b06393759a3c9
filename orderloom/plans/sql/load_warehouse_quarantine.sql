WITH funnel(table_name, offered, keyed, versions, sound, loaded) AS (
    SELECT 'customers', count(*), count(customer_id), count(DISTINCT t) FILTER (customer_id IS NOT NULL),
           (SELECT count(*) FROM {{sound_customers}}), (SELECT count(*) FROM {{sound_customers}})
    FROM {{clean_customers}} t
    UNION ALL
    SELECT 'products', count(*), count(product_id), count(DISTINCT t) FILTER (product_id IS NOT NULL),
           (SELECT count(*) FROM {{sound_products}}), (SELECT count(*) FROM {{sound_products}})
    FROM {{clean_products}} t
    UNION ALL
    SELECT 'orders', count(*), count(order_id), count(DISTINCT t) FILTER (order_id IS NOT NULL),
           (SELECT count(*) FROM {{sound_orders}}), (SELECT count(*) FROM {{loaded_orders}})
    FROM {{clean_orders}} t
    UNION ALL
    SELECT 'order_items', count(*), count(item_id), count(DISTINCT t) FILTER (item_id IS NOT NULL),
           (SELECT count(*) FROM {{sound_order_items}}), (SELECT count(*) FROM {{loaded_order_items}})
    FROM {{clean_order_items}} t
)
SELECT table_name, unnest(['null_key', 'copy', 'conflict', 'missing_parent', 'loaded']) AS outcome,
       unnest([offered - keyed, keyed - versions, versions - sound, sound - loaded, loaded]) AS row_count
FROM funnel
