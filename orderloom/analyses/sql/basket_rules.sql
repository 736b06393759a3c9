SELECT a AS antecedent, b AS consequent, together AS pair_orders, together / all_baskets AS support,
       together / with_a AS confidence, together * all_baskets / (with_a * with_b) AS lift
FROM {{pairs_with_supports}}
WHERE together >= 3
