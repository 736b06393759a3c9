WITH days AS (
    SELECT region_code AS region, order_date::DATE AS day,
           coalesce(sum(quantity::DECIMAL(24, 0) * unit_price * (100 - coalesce(discount_percent, 0)) * 0.01), 0)
               AS amount
    FROM {{merged_orders}} JOIN {{merged_order_items}} USING (order_id)
    WHERE status IS DISTINCT FROM 'CANCELLED'
    GROUP BY 1, 2
)
SELECT region AS region_code, day AS order_date, round(amount, 2)::DOUBLE AS daily_revenue,
       round(sum(amount) OVER (PARTITION BY region ORDER BY day NULLS FIRST), 2)::DOUBLE AS running_total,
       earlier.daily_revenue AS old_daily_revenue
FROM days LEFT JOIN {{regional_running_revenue}} earlier
    ON region IS NOT DISTINCT FROM earlier.region_code AND day IS NOT DISTINCT FROM earlier.order_date
