SELECT customer_id FROM wh_customers
UNION SELECT customer_id FROM {{sound_customers}}
UNION SELECT customer_id FROM {{later_sound_customers}}
