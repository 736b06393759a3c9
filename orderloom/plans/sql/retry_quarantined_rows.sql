WITH customer_ids AS {{known_customer_ids}}, product_ids AS {{known_product_ids}},
held_orders AS (
    SELECT *, coalesce(order_id IN (SELECT order_id FROM raw2_orders), false) AS resent
    FROM {{sound_orders}} ANTI JOIN {{accepted_orders}} USING (order_id)
), held_lines AS (
    SELECT *, coalesce(item_id IN (SELECT item_id FROM raw2_order_items), false) AS resent
    FROM {{sound_order_items}} ANTI JOIN {{accepted_order_items}} USING (item_id)
), order_ids AS (
    SELECT order_id FROM {{merged_orders}}
    UNION
    SELECT order_id FROM (FROM {{later_sound_orders}} UNION ALL BY NAME FROM held_orders WHERE NOT resent)
    WHERE customer_id IN (FROM customer_ids)
), item_ids AS (
    SELECT item_id FROM {{merged_order_items}}
    UNION
    SELECT item_id FROM (FROM {{later_sound_order_items}} UNION ALL BY NAME FROM held_lines WHERE NOT resent)
    WHERE order_id IN (FROM order_ids) AND product_id IN (FROM product_ids)
), held(table_name, row_key, resent, missing, is_stored) AS (
    SELECT 'orders', order_id, resent, if(customer_id IN (FROM customer_ids), NULL, 'customer_id'),
           order_id IN (FROM order_ids)
    FROM held_orders
    UNION ALL
    SELECT 'order_items', item_id, resent,
           if(order_id IN (FROM order_ids), if(product_id IN (FROM product_ids), NULL, 'product_id'), 'order_id'),
           item_id IN (FROM item_ids)
    FROM held_lines
)
SELECT table_name, row_key,
       CASE WHEN resent THEN 'superseded' WHEN missing IS NULL THEN 'recovered' ELSE 'waiting' END AS outcome,
       if(resent, NULL, missing) AS missing_link, is_stored AS "stored"
FROM held
