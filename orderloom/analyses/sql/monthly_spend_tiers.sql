SELECT strftime(first_day, '%Y-%m') AS month, tier AS revenue_category, count(*) AS customer_count
FROM {{customer_month_tiers}}
GROUP BY 1, 2
