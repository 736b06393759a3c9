WITH anomalies AS {{item_anomaly_counts}}
SELECT 1 AS position, 'missing_customer_id' AS metric, count(*) AS row_count
FROM raw_orders
WHERE regexp_full_match(coalesce(customer_id, ''), '[\s\v\x85\pZ]*')
UNION ALL SELECT 2, 'unparseable_order_date', count(*) FROM {{clean_orders}} WHERE order_date IS NULL
UNION ALL SELECT 3, 'product_names_normalized', count(*) FROM {{renamed_products}}
    WHERE nullif(product_name, '') IS DISTINCT FROM coalesce(cleaned_name, '')
UNION ALL SELECT 4, 'invalid_emails', count(*) FROM {{invalid_emails}}
UNION ALL SELECT 5, 'invalid_order_references', count(*) FROM {{orphan_order_items}}
UNION ALL SELECT 6, 'negative_quantities', negative_quantities FROM anomalies
UNION ALL SELECT 7, 'zero_quantities', zero_quantities FROM anomalies
UNION ALL SELECT 8, 'discounts_over_100', discounts_over_100 FROM anomalies
