SELECT customer_id, count(*) AS order_count, max(order_date) AS last_order_date,
       avg(days_gap) AS mean_gap_days, risk_flag
FROM {{order_gaps}}
GROUP BY customer_id, risk_flag
