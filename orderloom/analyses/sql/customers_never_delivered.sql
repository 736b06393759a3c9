SELECT customer_id FROM wh_orders WHERE customer_id <> ''
EXCEPT
SELECT customer_id FROM wh_orders WHERE status = 'DELIVERED'
