SELECT customer_id, day AS order_date, previous_order_date, day - previous_order_date AS days_gap,
       if(avg(day - previous_order_date) OVER (PARTITION BY customer_id) > 30, 'At Risk', 'Normal') AS risk_flag
FROM (
    SELECT customer_id, order_date::DATE AS day,
           lag(day) OVER (PARTITION BY customer_id ORDER BY day NULLS FIRST) AS previous_order_date
    FROM wh_orders
    WHERE customer_id <> ''
)
