WITH members AS {{basket_members}}
SELECT one.product_id AS a, other.product_id AS b, count(*) AS together
FROM members one JOIN members other USING (order_id)
WHERE a <> b
GROUP BY a, b
