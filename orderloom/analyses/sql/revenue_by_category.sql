SELECT category, round(sum(amount), 2)::DOUBLE AS total_revenue
FROM {{ordered_lines}} JOIN wh_products USING (product_id)
WHERE status IS DISTINCT FROM 'CANCELLED'
GROUP BY category
