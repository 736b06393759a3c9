SELECT nullif(COLUMNS('_id$'), ''),
       TRY_CAST(
           regexp_extract(COLUMNS('quantity|unit_price|discount_percent'),
                          '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$')
           AS DECIMAL(38, 15)
       )
FROM raw_order_items
