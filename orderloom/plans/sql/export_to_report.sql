WITH lines AS (
    SELECT order_id, customer_id, order_date::DATE AS day, day BETWEEN '2025-11-01' AND '2025-11-30' AS in_period,
           quantity::DECIMAL(24, 0) * unit_price * (100 - coalesce(discount_percent, 0)) * 0.01 AS amount
    FROM {{loaded_orders}} LEFT JOIN {{loaded_order_items}} USING (order_id)
)
SELECT 'monthly' AS report_type, DATE '2025-11-01' AS start_date, DATE '2025-11-30' AS end_date, total_orders,
       round(later, 2)::DOUBLE AS revenue, unique_customers, round(earlier, 2)::DOUBLE AS previous_revenue,
       round((100 * (later - earlier) / nullif(earlier, 0))::DECIMAL(38, 10), 2)::DOUBLE AS change_percent
FROM (
    SELECT count(DISTINCT order_id) FILTER (in_period) AS total_orders,
           count(DISTINCT customer_id) FILTER (in_period) AS unique_customers,
           coalesce(sum(amount) FILTER (in_period), 0) AS later,
           coalesce(sum(amount) FILTER (day BETWEEN '2025-10-02' AND '2025-10-31'), 0) AS earlier
    FROM lines
)
