SELECT customer_id,
       first(category ORDER BY order_date NULLS FIRST, item_id) AS first_category,
       last(category ORDER BY order_date NULLS FIRST, item_id) AS recent_category,
       if(first_category IS DISTINCT FROM recent_category, 'Yes', 'No') AS category_shift
FROM {{ordered_lines}} JOIN wh_products USING (product_id)
WHERE customer_id <> ''
GROUP BY customer_id
