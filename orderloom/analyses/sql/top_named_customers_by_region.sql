SELECT region_code,
       (row_number() OVER (PARTITION BY region_code ORDER BY round(sum(amount), 2) DESC, customer_id))::INTEGER
           AS position,
       customer_id, round(sum(amount), 2)::DOUBLE AS total_order_value
FROM {{ordered_lines}}
WHERE customer_id NOT IN ('', 'UNKNOWN_CUSTOMER')
GROUP BY region_code, customer_id
QUALIFY position <= 10
