SELECT product_id FROM wh_products
UNION SELECT product_id FROM {{sound_products}}
UNION SELECT product_id FROM {{later_sound_products}}
