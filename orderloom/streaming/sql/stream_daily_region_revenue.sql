SELECT region_code, order_date, count(*) AS line_count,
       round(coalesce(sum(quantity::DECIMAL(24, 0) * unit_price * (100 - coalesce(discount_percent, 0)) * 0.01), 0), 2)
           ::DOUBLE AS revenue
FROM (SELECT DISTINCT order_id, order_date::DATE AS order_date, region_code FROM {{clean_orders}})
JOIN (SELECT DISTINCT * FROM {{clean_order_items}}) USING (order_id)
WHERE order_date IS NOT NULL
GROUP BY 1, 2
