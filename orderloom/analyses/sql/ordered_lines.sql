SELECT * FROM {{priced_lines}} JOIN wh_orders USING (order_id)
