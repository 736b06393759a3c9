SELECT strftime(order_date, '%Y-%m') AS month,
       round(sum(list_value), 2)::DOUBLE AS gross_sales,
       round(sum(if(quantity > 0, list_value - amount, 0)), 2)::DOUBLE AS discounts,
       round(sum(if(quantity < 0, -amount, 0)), 2)::DOUBLE AS refunds,
       round(sum(amount), 2)::DOUBLE AS net_revenue,
       round(sum(if(status = 'CANCELLED', amount, 0)), 2)::DOUBLE AS cancelled_revenue,
       round(sum(if(customer_id = 'UNKNOWN_CUSTOMER', amount, 0)), 2)::DOUBLE AS anonymous_revenue
FROM (
    SELECT *, if(quantity > 0, quantity::DECIMAL(24, 0) * coalesce(unit_price, 0), 0) AS list_value
    FROM {{ordered_lines}}
)
GROUP BY 1
