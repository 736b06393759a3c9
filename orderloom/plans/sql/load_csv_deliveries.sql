WITH lines AS (
    SELECT *, coalesce(sum(len(string_split(line_text, '"')) - 1) OVER earlier, 0) % 2 = 0 AS starts_record
    FROM product_csv_lines
    WINDOW earlier AS (PARTITION BY file_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), records AS (
    SELECT file_id, start, start = min(start) OVER (PARTITION BY file_id) AS is_header,
           string_agg(line_text, chr(10) ORDER BY line_no) AS content
    FROM (SELECT *, max(if(starts_record, line_no, NULL)) OVER (PARTITION BY file_id ORDER BY line_no) AS start
          FROM lines)
    GROUP BY file_id, start
), split AS (
    SELECT file_id, start, is_header,
           CASE WHEN regexp_full_match(record, '(("([^"]|"")*"|[^",]*),)+') THEN [
               if(field[1] = '"', replace(field[2:-3], '""', '"'), field[:-2])
               FOR field IN regexp_extract_all(record, '("([^"]|"")*"|[^",]*),')
           ] END AS fields
    FROM (SELECT *, regexp_replace(content, if(is_header, '^\x{FEFF}|\r$', '\r$'), '', 'g') || ',' AS record
          FROM records)
    WHERE is_header OR record <> ','
), cells AS (
    SELECT file_id, body.start, body.is_header,
           nullif(list_reverse(body.fields)[list_position(list_reverse(head.fields), 'product_id')], '') AS product_id,
           list_reverse(body.fields)[list_position(list_reverse(head.fields), 'cost_price')] AS cost_text,
           TRY_CAST(regexp_extract(cost_text, '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$') AS DECIMAL(12, 2)) AS cost,
           CASE WHEN head.fields IS NULL OR NOT list_contains(head.fields, 'product_id') OR NOT list_has_all(
                    ['product_id', 'product_name', 'category', 'subcategory', 'cost_price'], head.fields) THEN 1
                WHEN len(body.fields) IS DISTINCT FROM len(head.fields) THEN 2
                WHEN NOT body.is_header AND cost_text <> '' AND cost IS NULL THEN 3 END AS fault
    FROM split body JOIN (FROM split WHERE is_header) head USING (file_id)
), offered AS (
    FROM cells WHERE NOT is_header AND file_id NOT IN (SELECT file_id FROM cells WHERE fault > 0)
), files AS (
    SELECT DISTINCT ON (file_id) * FROM (
        SELECT file_id, coalesce(fault, 5) AS code, if(fault > 0, start, NULL) AS bad_line_no FROM cells
        UNION ALL
        SELECT file_id, 4, start FROM offered QUALIFY count(product_id) OVER (PARTITION BY product_id) <> 1
    )
    ORDER BY code, bad_line_no
)
SELECT files.file_id, ['bad_header', 'malformed', 'unreadable_cell', 'bad_key', 'loaded'][code] AS outcome, bad_line_no,
       count(product_id) AS rows_stored, coalesce(sum(cost), 0)::DECIMAL(22, 2) AS cost_total
FROM files LEFT JOIN offered ON files.file_id = offered.file_id AND code = 5
GROUP BY ALL
