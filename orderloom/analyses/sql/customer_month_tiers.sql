SELECT customer_id, date_trunc('month', order_date) AS first_day,
       CASE WHEN sum(amount) < 5000 THEN 'Low' WHEN sum(amount) <= 10000 THEN 'Medium' ELSE 'High' END AS tier
FROM {{ordered_lines}}
WHERE customer_id <> ''
GROUP BY 1, 2
