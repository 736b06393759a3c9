SELECT * FROM {{sound_orders}} SEMI JOIN {{sound_customers}} USING (customer_id)
