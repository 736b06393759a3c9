WITH accepted AS {{sound_orders}}
SELECT accepted.*,
       CASE WHEN held.order_id IS NULL THEN 'inserted'
            WHEN held IS DISTINCT FROM accepted THEN 'updated' ELSE 'unchanged' END AS action
FROM accepted LEFT JOIN wh_orders held USING (order_id)
UNION ALL
SELECT *, 'kept' FROM wh_orders ANTI JOIN accepted USING (order_id)
