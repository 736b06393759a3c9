WITH accepted_lines AS {{accepted_order_items}}
SELECT * FROM accepted_lines UNION ALL SELECT * FROM wh_order_items ANTI JOIN accepted_lines USING (item_id)
