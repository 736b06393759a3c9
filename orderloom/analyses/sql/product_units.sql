SELECT product_id, product_name, category, sum(amount) AS amount,
       coalesce(sum(quantity) FILTER (quantity > 0), 0)::BIGINT AS purchased_qty,
       coalesce(-sum(quantity) FILTER (quantity < 0), 0)::BIGINT AS returned_qty
FROM {{priced_lines}} JOIN wh_products USING (product_id)
GROUP BY ALL
