SELECT * FROM (SELECT DISTINCT * FROM {{clean_order_items}})
QUALIFY count(item_id) OVER (PARTITION BY item_id) = 1
