SELECT item_id, order_id, product_id, unit_price, middle::DOUBLE AS median_price
FROM wh_order_items
JOIN (SELECT product_id, median(unit_price::DECIMAL(18, 4)) AS middle FROM wh_order_items GROUP BY 1) USING (product_id)
WHERE middle > 0 AND (unit_price > 5 * middle OR 5 * unit_price < middle)
