WITH raw_products AS (FROM raw2_products) FROM {{sound_products}}
