WITH dated AS (SELECT *, order_date::DATE AS day FROM {{order_values}} WHERE order_date IS NOT NULL),
days AS (SELECT day, sum(amount) AS amount FROM dated GROUP BY 1),
periods AS (
    SELECT report_type, date_trunc(unit, day)::DATE AS start_date,
           (date_trunc(unit, day) + ('1 ' || unit)::INTERVAL)::DATE - 1 AS end_date,
           count(*) AS total_orders, sum(amount) AS later, count(DISTINCT nullif(customer_id, '')) AS unique_customers
    FROM dated, (VALUES ('daily', 'day'), ('weekly', 'week'), ('monthly', 'month')) units(report_type, unit)
    GROUP BY 1, 2, 3
), compared AS (
    SELECT periods.*, coalesce(sum(days.amount), 0) AS earlier
    FROM periods LEFT JOIN days ON start_date - day BETWEEN 1 AND end_date - start_date + 1
    GROUP BY ALL
)
SELECT report_type, start_date, end_date, total_orders, round(later, 2)::DOUBLE AS revenue, unique_customers,
       round(earlier, 2)::DOUBLE AS previous_revenue,
       round((100 * (later - earlier) / nullif(earlier, 0))::DECIMAL(38, 10), 2)::DOUBLE AS change_percent
FROM compared
