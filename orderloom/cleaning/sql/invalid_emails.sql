SELECT nullif(customer_id, '') AS customer_id
FROM (SELECT customer_id, regexp_replace(coalesce(email, ''), '\n\z', '') AS address FROM raw_customers)
WHERE address NOT LIKE '_%@_%._%' OR regexp_matches(address, '@.*@|[\s\v\x85\pZ]')
