SELECT category, sum(purchased_qty)::BIGINT AS purchased_qty, sum(returned_qty)::BIGINT AS returned_qty,
       100 * sum(returned_qty)::DOUBLE / nullif(sum(purchased_qty + returned_qty), 0) AS return_rate_percent,
       round(sum(amount), 2)::DOUBLE AS revenue
FROM {{product_units}}
GROUP BY 1
