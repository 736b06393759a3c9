WITH months AS {{monthly_values}}
SELECT strftime(first_day, '%Y') AS year, strftime(first_day, '%m') AS month, round(amount, 2)::DOUBLE AS revenue,
       round(earlier, 2)::DOUBLE AS prev_year_revenue,
       round((100 * (amount - earlier) / nullif(earlier, 0))::DECIMAL(38, 10), 2)::DOUBLE AS yoy_growth_percent
FROM months LEFT JOIN (SELECT first_day + INTERVAL 1 YEAR AS first_day, amount AS earlier FROM months) USING (first_day)
