SELECT count(*) FILTER (quantity < 0) AS negative_quantities, count(*) FILTER (quantity = 0) AS zero_quantities,
       count(*) FILTER (discount_percent > 100) AS discounts_over_100
FROM {{item_numbers}}
