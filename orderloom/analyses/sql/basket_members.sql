SELECT DISTINCT order_id, product_id FROM wh_order_items
