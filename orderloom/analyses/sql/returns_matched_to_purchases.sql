WITH lines AS {{ordered_lines}}
SELECT back.item_id, back.customer_id, back.product_id, -back.quantity::BIGINT AS returned_qty,
       sale.item_id AS purchase_item_id, (back.order_date::DATE - sale.order_date::DATE)::INTEGER AS days_since_purchase
FROM lines back
LEFT JOIN (SELECT * FROM lines WHERE quantity > 0 AND customer_id NOT IN ('', 'UNKNOWN_CUSTOMER')) sale
    ON sale.customer_id = back.customer_id AND sale.product_id = back.product_id AND sale.order_date <= back.order_date
WHERE back.quantity < 0
QUALIFY row_number() OVER (PARTITION BY back.item_id ORDER BY sale.order_date DESC, sale.item_id DESC) = 1
