SELECT customer_id, round(amount, 2)::DOUBLE AS total_value,
       ntile(4) OVER (ORDER BY amount DESC, customer_id) AS quartile,
       ['Platinum', 'Gold', 'Silver', 'Bronze'][quartile] AS quartile_label
FROM {{customer_values}}
