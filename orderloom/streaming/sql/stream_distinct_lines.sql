SELECT DISTINCT * FROM {{clean_order_items}}
