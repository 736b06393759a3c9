WITH raw_orders AS (FROM raw2_orders) FROM {{sound_orders}}
