SELECT customer_id, (max(last_day) OVER () - last_day)::INTEGER AS recency_days, frequency,
       round(amount, 2)::DOUBLE AS monetary,
       (ntile(4) OVER (ORDER BY last_day DESC, customer_id))::INTEGER AS r_quartile,
       (ntile(4) OVER (ORDER BY frequency DESC, customer_id))::INTEGER AS f_quartile,
       (ntile(4) OVER (ORDER BY amount DESC, customer_id))::INTEGER AS m_quartile
FROM (
    SELECT customer_id, max(order_date)::DATE AS last_day, count(*) AS frequency, sum(amount) AS amount
    FROM {{order_values}}
    WHERE order_date IS NOT NULL AND customer_id NOT IN ('', 'UNKNOWN_CUSTOMER')
    GROUP BY 1
)
