WITH accounts AS (
    SELECT customer_id, registration_date, false AS is_new FROM wh_customers
    UNION ALL
    SELECT 'UNKNOWN_CUSTOMER', NULL, true WHERE 'UNKNOWN_CUSTOMER' NOT IN (SELECT customer_id FROM wh_customers)
), judged AS (
    SELECT customer_id, count(order_id) AS orders_before,
           CASE WHEN is_new THEN 'added'
                WHEN customer_id <> 'UNKNOWN_CUSTOMER' AND registration_date < '2024-01-01'
                    AND count(order_id) = count(*) FILTER (order_date < '2024-01-01') THEN 'erased'
                ELSE 'kept' END AS action
    FROM accounts LEFT JOIN wh_orders USING (customer_id)
    GROUP BY customer_id, registration_date, is_new
)
SELECT customer_id, action, orders_before,
       CASE WHEN action = 'erased' THEN 0
            WHEN customer_id = 'UNKNOWN_CUSTOMER'
                THEN orders_before + sum(if(action = 'erased', orders_before, 0)) OVER ()
            ELSE orders_before END::BIGINT AS orders_after
FROM judged
