SELECT * FROM (SELECT DISTINCT * FROM {{clean_customers}})
QUALIFY count(customer_id) OVER (PARTITION BY customer_id) = 1
