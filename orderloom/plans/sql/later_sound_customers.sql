WITH raw_customers AS (FROM raw2_customers) FROM {{sound_customers}}
