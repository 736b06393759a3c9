WITH tiers AS (SELECT * FROM {{customer_month_tiers}} WHERE first_day IS NOT NULL),
earlier AS (SELECT customer_id, first_day + INTERVAL 1 MONTH AS first_day, tier FROM tiers)
SELECT strftime(first_day, '%Y-%m') AS month, coalesce(earlier.tier, 'Inactive') AS from_tier,
       coalesce(tiers.tier, 'Inactive') AS to_tier, count(*) AS customer_count
FROM tiers FULL JOIN earlier USING (customer_id, first_day)
WHERE first_day > (SELECT min(first_day) FROM tiers) AND first_day <= (SELECT max(first_day) FROM tiers)
GROUP BY 1, 2, 3
