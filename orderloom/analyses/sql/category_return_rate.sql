SELECT category, 100 * sum(returned_qty)::DOUBLE / nullif(sum(purchased_qty + returned_qty), 0) AS return_rate_percent
FROM {{product_units}}
GROUP BY category
