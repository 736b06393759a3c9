SELECT *
FROM {{sound_order_items}}
WHERE order_id IN (SELECT order_id FROM {{merged_orders}})
    AND product_id IN (SELECT product_id FROM wh_products UNION SELECT product_id FROM {{sound_products}})
