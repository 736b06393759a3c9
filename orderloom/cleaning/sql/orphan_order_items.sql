SELECT * FROM (SELECT nullif(COLUMNS(*), '') FROM raw_order_items) ANTI JOIN raw_orders USING (order_id)
