WITH accepted AS {{sound_customers}}
SELECT accepted.*,
       CASE WHEN held.customer_id IS NULL THEN 'inserted'
            WHEN held IS DISTINCT FROM accepted THEN 'updated' ELSE 'unchanged' END AS action
FROM accepted LEFT JOIN wh_customers held USING (customer_id)
UNION ALL
SELECT *, 'kept' FROM wh_customers ANTI JOIN accepted USING (customer_id)
