SELECT * FROM (SELECT DISTINCT * FROM {{clean_products}})
QUALIFY count(product_id) OVER (PARTITION BY product_id) = 1
