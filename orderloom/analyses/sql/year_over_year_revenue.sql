SELECT strftime(first_day, '%Y') AS year, strftime(first_day, '%m') AS month, round(amount, 2)::DOUBLE AS revenue,
       round(earlier, 2)::DOUBLE AS prev_year_revenue,
       round((100 * (amount - earlier) / nullif(earlier, 0))::DECIMAL(38, 10), 2)::DOUBLE AS yoy_growth_percent
FROM (SELECT *, lag(amount, 12) OVER (ORDER BY first_day NULLS FIRST) AS earlier FROM {{monthly_values}})
