SELECT product_id, product_name, purchased_qty, returned_qty FROM {{product_units}} WHERE returned_qty > purchased_qty
