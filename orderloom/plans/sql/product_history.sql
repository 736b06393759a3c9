WITH changed AS (SELECT * FROM {{sound_products}} EXCEPT SELECT * FROM wh_products)
SELECT product_id, 1 AS version, * EXCLUDE (product_id), NULL::DATE AS valid_from,
       if(product_id IN (SELECT product_id FROM changed), DATE '2026-01-01', NULL) AS valid_to
FROM wh_products
UNION ALL
SELECT product_id, if(product_id IN (SELECT product_id FROM wh_products), 2, 1), * EXCLUDE (product_id),
       DATE '2026-01-01', NULL
FROM changed
