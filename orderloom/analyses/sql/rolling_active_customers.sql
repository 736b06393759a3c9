WITH dated AS (SELECT *, order_date::DATE AS ordered FROM wh_orders WHERE order_date IS NOT NULL AND customer_id <> ''),
calendar AS (
    SELECT region_code, day::DATE AS day
    FROM (SELECT DISTINCT region_code FROM dated),
         (SELECT unnest(generate_series(min(ordered), max(ordered), INTERVAL 1 DAY)) AS day FROM dated)
)
SELECT calendar.region_code, day, count(order_id) AS order_count, count(DISTINCT customer_id) AS active_customers
FROM calendar LEFT JOIN dated
    ON calendar.region_code IS NOT DISTINCT FROM dated.region_code AND ordered BETWEEN day - 29 AND day
GROUP BY 1, 2
