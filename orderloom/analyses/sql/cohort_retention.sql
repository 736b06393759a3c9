SELECT strftime(registration_date, '%Y-%m') AS cohort_month,
       count(DISTINCT customer_id) AS cohort_customers,
       count(DISTINCT customer_id) FILTER (age = 0) AS month_0,
       count(DISTINCT customer_id) FILTER (age = 1) AS month_1,
       count(DISTINCT customer_id) FILTER (age = 2) AS month_2,
       count(DISTINCT customer_id) FILTER (age = 3) AS month_3,
       round(10000 * month_0 / cohort_customers) / 100 AS retention_0_pct,
       round(10000 * month_1 / cohort_customers) / 100 AS retention_1_pct,
       round(10000 * month_2 / cohort_customers) / 100 AS retention_2_pct,
       round(10000 * month_3 / cohort_customers) / 100 AS retention_3_pct
FROM (
    SELECT *, date_diff('month', registration_date, order_date::DATE) AS age
    FROM wh_customers LEFT JOIN (SELECT * FROM wh_orders WHERE customer_id <> '') USING (customer_id)
    WHERE registration_date IS NOT NULL
)
GROUP BY 1
HAVING count(order_id) > 0
