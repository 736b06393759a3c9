WITH history AS (
    SELECT customer_id, registration_date, count(order_id) AS order_count, min(order_date)::DATE AS first_order_date,
           max(order_date)::DATE AS last_order_date
    FROM wh_customers LEFT JOIN wh_orders USING (customer_id)
    WHERE customer_id <> ''
    GROUP BY 1, 2
)
SELECT customer_id, order_count, first_order_date, last_order_date,
       coalesce(first_order_date < registration_date, false) AS ordered_before_registration,
       customer_id IN {{customers_never_delivered}} AS never_delivered,
       total_value, quartile_label, risk_flag, category_shift
FROM history
LEFT JOIN {{customer_value_quartiles}} USING (customer_id)
LEFT JOIN (SELECT DISTINCT customer_id, risk_flag FROM {{order_gaps}}) USING (customer_id)
LEFT JOIN {{category_shift}} USING (customer_id)
