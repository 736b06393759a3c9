SELECT *
FROM {{sound_orders}}
WHERE customer_id IN (SELECT customer_id FROM wh_customers UNION SELECT customer_id FROM {{sound_customers}})
