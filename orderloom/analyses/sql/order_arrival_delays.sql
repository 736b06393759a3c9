WITH delays AS (
    SELECT min(arrived_at::DATE - order_date::DATE) FILTER (arrived_at::DATE >= order_date::DATE)::INTEGER AS days_late,
           CASE WHEN days_late >= 0 THEN 'arrived' WHEN count(arrived_at) > 0 THEN 'dated_ahead' ELSE 'not_logged' END
               AS arrival
    FROM wh_orders LEFT JOIN order_arrivals USING (order_id)
    WHERE order_date IS NOT NULL
    GROUP BY order_id
)
SELECT arrival, days_late, count(*) AS order_count,
       if(arrival = 'arrived',
          round(10000 * sum(count(days_late)) OVER (ORDER BY days_late) / sum(count(days_late)) OVER ()) / 100,
          NULL) AS arrived_percent
FROM delays
GROUP BY arrival, days_late
