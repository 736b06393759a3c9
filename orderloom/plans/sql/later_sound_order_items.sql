WITH raw_order_items AS (FROM raw2_order_items) FROM {{sound_order_items}}
