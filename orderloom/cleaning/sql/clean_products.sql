SELECT nullif(product_id, '') AS product_id, coalesce(cleaned_name, '') AS product_name,
       nullif(category, '') AS category, nullif(subcategory, '') AS subcategory,
       CASE WHEN regexp_full_match(cost_price, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
           THEN TRY_CAST(cost_price AS DECIMAL(12, 2)) END AS cost_price
FROM {{renamed_products}}
