SELECT *
FROM {{sound_order_items}} SEMI JOIN {{loaded_orders}} USING (order_id) SEMI JOIN {{sound_products}} USING (product_id)
