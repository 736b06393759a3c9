WITH dated AS (SELECT order_date, max(order_date) OVER () AS latest FROM wh_orders WHERE order_date IS NOT NULL)
SELECT strftime(order_date, '%Y-%m') AS month, count(*) AS order_count
FROM dated
WHERE (year(order_date) + 1, month(order_date), day(order_date)) >= (year(latest), month(latest), day(latest))
GROUP BY 1
