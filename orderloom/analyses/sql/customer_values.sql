SELECT customer_id, sum(amount) AS amount FROM {{ordered_lines}} WHERE customer_id <> '' GROUP BY customer_id
