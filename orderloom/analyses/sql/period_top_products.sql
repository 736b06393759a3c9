SELECT (row_number() OVER (ORDER BY sum(amount) DESC, product_id))::INTEGER AS position, product_name,
       round(sum(amount), 2)::DOUBLE AS revenue
FROM {{ordered_lines}} JOIN wh_products USING (product_id)
WHERE strftime(order_date, '%Y-%m') = '2025-03'
GROUP BY product_id, product_name
QUALIFY position <= 3
