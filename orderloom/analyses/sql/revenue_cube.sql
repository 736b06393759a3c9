SELECT grouping(month, region_code, category)::INTEGER AS level, month, region_code, category,
       round(sum(amount), 2)::DOUBLE AS revenue, count(DISTINCT order_id) AS order_count,
       count(DISTINCT nullif(customer_id, '')) AS customer_count
FROM (SELECT *, strftime(order_date, '%Y-%m') AS month FROM {{ordered_lines}}) JOIN wh_products USING (product_id)
WHERE status IS DISTINCT FROM 'CANCELLED'
GROUP BY CUBE (month, region_code, category)
HAVING count(*) > 0
