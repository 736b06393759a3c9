WITH customers AS (SELECT false AS sent, * FROM wh_customers UNION ALL SELECT true, * FROM {{clean_customers}}),
products AS (SELECT false AS sent, * FROM wh_products UNION ALL SELECT true, * FROM {{clean_products}}),
orders AS (SELECT false AS sent, * FROM wh_orders UNION ALL SELECT true, * FROM {{clean_orders}}),
lines AS (SELECT false AS sent, * FROM wh_order_items UNION ALL SELECT true, * FROM {{clean_order_items}}),
buckets(table_name, measure, sent, bucket) AS (
    SELECT 'customers', 'customer_type', sent, customer_type FROM customers
    UNION ALL SELECT 'products', 'category', sent, category FROM products
    UNION ALL SELECT 'products', 'cost_digits', sent, length(floor(abs(cost_price))::TEXT)::TEXT FROM products
    UNION ALL SELECT 'orders', 'status', sent, status FROM orders
    UNION ALL SELECT 'orders', 'region_code', sent, region_code FROM orders
    UNION ALL SELECT 'orders', 'weekday', sent, isodow(order_date)::TEXT FROM orders
    UNION ALL SELECT 'orders', 'anonymous', sent, (customer_id = 'UNKNOWN_CUSTOMER')::TEXT FROM orders
    UNION ALL SELECT 'order_items', 'quantity', sent, quantity::TEXT FROM lines
    UNION ALL SELECT 'order_items', 'price_digits', sent, length(floor(abs(unit_price))::TEXT)::TEXT FROM lines
    UNION ALL SELECT 'order_items', 'discount_tens', sent, floor(discount_percent * 0.1)::TEXT FROM lines
), gains AS (
    SELECT table_name, measure, bucket,
           sum(count(*) FILTER (NOT sent)) OVER (PARTITION BY measure) AS stored_rows,
           sum(count(*) FILTER (sent)) OVER (PARTITION BY measure) AS offered_rows,
           count(*) FILTER (sent) * stored_rows - count(*) FILTER (NOT sent) * offered_rows AS gain
    FROM buckets
    GROUP BY 1, 2, 3
)
SELECT table_name, measure, stored_rows::BIGINT AS stored_rows, offered_rows::BIGINT AS offered_rows,
       round(5000 * sum(abs(gain)) / (stored_rows * offered_rows)) / 100 AS drift_percent,
       last(bucket ORDER BY gain, bucket NULLS FIRST) AS fastest_growing
FROM gains
WHERE stored_rows > 0 AND offered_rows > 0
GROUP BY table_name, measure, stored_rows, offered_rows
