SELECT *,
       CAST(coalesce(quantity, 0)::DECIMAL(24, 0) * coalesce(unit_price, 0)
            * (100 - coalesce(discount_percent, 0)) * 0.01 AS DECIMAL(28, 6)) AS amount
FROM wh_order_items
