SELECT nullif(order_id, '') AS order_id,
       coalesce(nullif(regexp_replace(customer_id, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), ''), 'UNKNOWN_CUSTOMER')
           AS customer_id,
       CASE WHEN regexp_full_match(order_date, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?')
                THEN try_strptime(order_date, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d'])
            WHEN regexp_full_match(order_date, '\d\d-\d\d-\d{4}( \d\d:\d\d:\d\d)?')
                THEN try_strptime(order_date, ['%d-%m-%Y %H:%M:%S', '%d-%m-%Y'])
       END AS order_date,
       nullif(status, '') AS status, nullif(region_code, '') AS region_code
FROM raw_orders
