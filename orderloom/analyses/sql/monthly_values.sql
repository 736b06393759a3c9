SELECT date_trunc('month', order_date) AS first_day, sum(amount) AS amount FROM {{ordered_lines}} GROUP BY 1
