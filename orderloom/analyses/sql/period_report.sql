SELECT 'monthly' AS report_type, DATE '2025-03-01' AS start_date, DATE '2025-03-31' AS end_date, total_orders,
       round(later, 2)::DOUBLE AS revenue, unique_customers, round(earlier, 2)::DOUBLE AS previous_revenue,
       round((100 * (later - earlier) / nullif(earlier, 0))::DECIMAL(38, 10), 2)::DOUBLE AS change_percent
FROM (
    SELECT count(*) FILTER (in_period) AS total_orders,
           count(DISTINCT nullif(customer_id, '')) FILTER (in_period) AS unique_customers,
           coalesce(sum(amount) FILTER (in_period), 0) AS later,
           coalesce(sum(amount) FILTER (order_date::DATE BETWEEN '2025-01-29' AND '2025-02-28'), 0) AS earlier
    FROM (SELECT *, strftime(order_date, '%Y-%m') = '2025-03' AS in_period FROM {{order_values}})
)
