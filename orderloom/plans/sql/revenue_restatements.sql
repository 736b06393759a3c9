WITH orders_1 AS {{merged_orders}}, lines_1 AS {{merged_order_items}},
new_orders AS (
    FROM {{later_sound_orders}} WHERE customer_id IN {{known_customer_ids}}
), orders_2 AS (
    FROM new_orders UNION ALL FROM orders_1 ANTI JOIN new_orders USING (order_id)
), new_lines AS (
    FROM {{later_sound_order_items}}
    WHERE order_id IN (SELECT order_id FROM orders_2) AND product_id IN {{known_product_ids}}
), lines_2 AS (
    FROM new_lines UNION ALL FROM lines_1 ANTI JOIN new_lines USING (item_id)
), placed AS (
    SELECT step, item_id, coalesce(strftime(order_date, '%Y-%m'), 'undated') AS place,
           coalesce(quantity::DECIMAL(24, 0) * unit_price * (100 - coalesce(discount_percent, 0)) * 0.01, 0) AS amount
    FROM (
        SELECT 0 AS step, * FROM wh_orders JOIN wh_order_items USING (order_id)
        UNION ALL SELECT 1, * FROM orders_1 JOIN lines_1 USING (order_id)
        UNION ALL SELECT 2, * FROM orders_2 JOIN lines_2 USING (order_id)
    )
), sides AS (
    SELECT here.step + (direction = 1)::INTEGER AS merge_no, direction = 1 AS is_old, here.place, here.amount,
           there.place AS other_place, there.amount AS other_amount
    FROM (SELECT *, unnest([1, -1]) AS direction FROM placed) here
    LEFT JOIN placed there ON here.item_id = there.item_id AND there.step = here.step + direction
)
SELECT merge_no, nullif(place, 'undated') AS month,
       round(sum(if(is_old, amount, 0)), 2)::DOUBLE AS revenue_before,
       round(sum(if(NOT is_old AND other_place IS NULL, amount, 0)), 2)::DOUBLE AS added,
       round(sum(if(NOT is_old AND other_place <> place, amount, 0)), 2)::DOUBLE AS moved_in,
       round(sum(if(is_old AND other_place IS DISTINCT FROM place, amount, 0)), 2)::DOUBLE AS moved_out,
       round(sum(if(NOT is_old AND other_place = place, amount - other_amount, 0)), 2)::DOUBLE AS corrected,
       round(sum(if(is_old, 0, amount)), 2)::DOUBLE AS revenue_after
FROM sides
WHERE merge_no IN (1, 2)
GROUP BY merge_no, place
