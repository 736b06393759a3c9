SELECT region_code, day AS order_date, round(sum(amount), 2)::DOUBLE AS daily_revenue,
       round(sum(sum(amount)) OVER (PARTITION BY region_code ORDER BY day NULLS FIRST), 2)::DOUBLE AS running_total
FROM (SELECT *, order_date::DATE AS day FROM {{ordered_lines}})
WHERE status IS DISTINCT FROM 'CANCELLED'
GROUP BY region_code, day
