WITH customers AS (
    SELECT email IS NULL OR email NOT LIKE '_%@_%._%'
               OR regexp_matches(regexp_replace(email, '\n\z', ''), '@.*@|[\s\v\x85\pZ]') AS invalid_email,
           registration_date IS NULL AS no_registration_date,
           (customer_type IN ('REGULAR', 'PREMIUM', 'VIP')) IS NOT TRUE AS unknown_type
    FROM wh_customers
), products AS (
    SELECT category IS NULL AS no_category, cost_price IS NULL AS no_cost FROM wh_products
), orders AS (
    SELECT order_date IS NULL AS no_date,
           (order_date::DATE < registration_date) IS TRUE AS before_registration,
           (status IN ('PLACED', 'SHIPPED', 'DELIVERED', 'CANCELLED', 'RETURNED')) IS NOT TRUE AS unknown_status,
           (region_code IN ('NORTH', 'SOUTH', 'EAST', 'WEST')) IS NOT TRUE AS unknown_region,
           order_id NOT IN (SELECT order_id FROM wh_order_items) AS no_lines
    FROM wh_orders LEFT JOIN wh_customers USING (customer_id)
), lines AS (
    SELECT coalesce(quantity, 0) = 0 AS no_units, unit_price IS NULL AS no_price,
           (quantity > 0 AND amount < quantity::DECIMAL(24, 0) * cost_price) IS TRUE AS sold_below_cost
    FROM {{priced_lines}} LEFT JOIN wh_products USING (product_id)
), findings(table_name, rule, broken) AS (
    SELECT 'customers', * FROM (UNPIVOT customers ON COLUMNS(*))
    UNION ALL SELECT 'products', * FROM (UNPIVOT products ON COLUMNS(*))
    UNION ALL SELECT 'orders', * FROM (UNPIVOT orders ON COLUMNS(*))
    UNION ALL SELECT 'order_items', * FROM (UNPIVOT lines ON COLUMNS(*))
), rules(table_name, rule) AS (
    SELECT 'customers', unnest(['invalid_email', 'no_registration_date', 'unknown_type'])
    UNION ALL SELECT 'products', unnest(['no_category', 'no_cost'])
    UNION ALL SELECT 'orders',
        unnest(['no_date', 'before_registration', 'unknown_status', 'unknown_region', 'no_lines'])
    UNION ALL SELECT 'order_items', unnest(['no_units', 'no_price', 'sold_below_cost'])
)
SELECT table_name, rule, count(*) FILTER (broken) AS row_count,
       round(10000 * row_count / nullif(count(broken), 0)) / 100 AS share_percent
FROM rules LEFT JOIN findings USING (table_name, rule)
GROUP BY 1, 2
