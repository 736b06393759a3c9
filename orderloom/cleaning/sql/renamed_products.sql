SELECT *,
       array_to_string(
           [upper(run[1]) || lower(run[2:]) FOR run IN regexp_extract_all(stripped, '[\p{Lu}\p{Ll}\p{Lt}]+|(?s:.)')], ''
       ) AS cleaned_name
FROM (
    SELECT *, regexp_replace(coalesce(product_name, ''), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS stripped
    FROM raw_products
)
