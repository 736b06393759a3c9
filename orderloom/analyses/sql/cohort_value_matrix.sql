WITH members AS (
    SELECT customer_id, registration_date, strftime(registration_date, '%Y-%m') AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_customers
    FROM wh_customers
    WHERE customer_id NOT IN ('', 'UNKNOWN_CUSTOMER')
), cells AS (
    SELECT cohort_month, date_diff('month', registration_date, order_date::DATE)::INTEGER AS month_offset,
           cohort_customers, count(DISTINCT customer_id) AS active_customers, sum(amount) AS amount
    FROM members JOIN {{order_values}} USING (customer_id)
    WHERE month_offset >= 0
    GROUP BY 1, 2, 3
)
SELECT * EXCLUDE (amount), round(amount, 2)::DOUBLE AS revenue,
       round((sum(amount) OVER so_far / cohort_customers)::DECIMAL(38, 10), 2)::DOUBLE AS cumulative_value
FROM cells
WINDOW so_far AS (PARTITION BY cohort_month ORDER BY month_offset)
