WITH RECURSIVE accounts AS (
    SELECT customer_id, registration_date,
           lower(regexp_replace(email, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS email,
           lower(regexp_replace(customer_name, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS name
    FROM wh_customers
    WHERE customer_id <> 'UNKNOWN_CUSTOMER'
), links AS MATERIALIZED (
    SELECT one.customer_id AS a, other.customer_id AS b
    FROM accounts one JOIN accounts other USING (email)
    WHERE email LIKE '_%@_%._%' AND NOT regexp_matches(email, '@.*@|[\s\v\x85\pZ]')
    UNION
    SELECT one.customer_id, other.customer_id
    FROM accounts one JOIN accounts other USING (name, registration_date)
    WHERE name <> ''
), reached AS (
    SELECT customer_id, customer_id AS origin FROM accounts
    UNION
    SELECT b, origin FROM reached JOIN links ON a = customer_id WHERE origin < b
)
SELECT customer_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY 1
