SELECT o.*, coalesce(sum(amount), 0) AS amount
FROM wh_orders o LEFT JOIN {{priced_lines}} USING (order_id)
GROUP BY ALL
