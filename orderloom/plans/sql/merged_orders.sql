WITH accepted AS {{accepted_orders}}
SELECT * FROM accepted UNION ALL SELECT * FROM wh_orders ANTI JOIN accepted USING (order_id)
