SELECT week_start,
       (row_number() OVER (PARTITION BY week_start ORDER BY sum(amount) DESC, product_id))::INTEGER AS position,
       product_id, product_name, round(sum(amount), 2)::DOUBLE AS revenue
FROM (SELECT *, date_trunc('week', order_date)::DATE AS week_start FROM {{ordered_lines}})
JOIN wh_products USING (product_id)
WHERE week_start IS NOT NULL
GROUP BY week_start, product_id, product_name
QUALIFY position <= 3
