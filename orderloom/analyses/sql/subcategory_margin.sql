SELECT category, subcategory, round(earned, 2)::DOUBLE AS revenue, round(spent, 2)::DOUBLE AS cost,
       round(earned - spent, 2)::DOUBLE AS margin,
       round((100 * (earned - spent) / nullif(earned, 0))::DECIMAL(38, 10), 2)::DOUBLE AS margin_percent, uncosted_lines
FROM (
    SELECT category, subcategory, sum(if(cost_price IS NULL, 0, amount)) AS earned,
           coalesce(sum(quantity::DECIMAL(24, 0) * cost_price), 0)::DECIMAL(38, 6) AS spent,
           count(*) - count(cost_price) AS uncosted_lines
    FROM {{ordered_lines}} JOIN wh_products USING (product_id)
    WHERE status IS DISTINCT FROM 'CANCELLED'
    GROUP BY 1, 2
)
