WITH months AS (
    SELECT product_id, date_trunc('month', order_date) AS first_day, sum(amount) AS amount
    FROM {{ordered_lines}}
    WHERE order_date IS NOT NULL
    GROUP BY 1, 2
), shifted AS (SELECT product_id, first_day + INTERVAL 1 YEAR AS first_day, amount AS earlier FROM months)
SELECT product_id, strftime(first_day, '%Y-%m') AS month, round(amount, 2)::DOUBLE AS revenue,
       round(earlier, 2)::DOUBLE AS prev_year_revenue,
       round((100 * (amount - earlier) / nullif(earlier, 0))::DECIMAL(38, 10), 2)::DOUBLE AS yoy_growth_percent
FROM months LEFT JOIN shifted USING (product_id, first_day)
