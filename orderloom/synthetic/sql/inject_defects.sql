SELECT 'name_padded' AS defect, count(*) // 25 AS row_count FROM wh_products
UNION ALL SELECT 'name_upper', count(*) // 17 - count(*) // (17 * 25) FROM wh_products
UNION ALL SELECT 'email_broken', count(*) * 2 // 100 FROM wh_customers
UNION ALL SELECT 'customer_missing', count(*) * 5 // 100 FROM wh_orders
UNION ALL SELECT 'date_day_first', count(*) * 5 // 100 FROM wh_orders
UNION ALL SELECT 'quantity_negative', count(*) * 3 // 100 FROM wh_order_items
