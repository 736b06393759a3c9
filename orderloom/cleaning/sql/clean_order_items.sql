SELECT item_id, order_id, product_id, TRY_CAST(trunc(quantity) AS INTEGER) AS quantity,
       TRY_CAST(round(unit_price, 2) AS DECIMAL(12, 2)) AS unit_price,
       round(CASE WHEN discount_percent < 0 THEN 0 WHEN discount_percent > 100 THEN 100 ELSE discount_percent END, 2)
           ::DECIMAL(5, 2) AS discount_percent
FROM {{item_numbers}}
