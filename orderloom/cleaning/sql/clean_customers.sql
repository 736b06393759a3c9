SELECT nullif(customer_id, '') AS customer_id,
       regexp_replace(nullif(customer_name, ''), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS customer_name,
       nullif(email, '') AS email,
       CASE WHEN regexp_full_match(registration_date, '\d{4}-\d\d-\d\d') THEN TRY_CAST(registration_date AS DATE) END
           AS registration_date,
       nullif(customer_type, '') AS customer_type
FROM raw_customers
UNION ALL
SELECT 'UNKNOWN_CUSTOMER', 'Unknown Customer', 'unknown@example.com', DATE '1900-01-01', 'REGULAR'
WHERE NOT EXISTS (FROM raw_customers WHERE customer_id = 'UNKNOWN_CUSTOMER')
