WITH terminated AS (
    SELECT file_id, line_no, regexp_replace(line_text, if(line_no = 1, '^\x{FEFF}|\r$', '\r$'), '', 'g') || ',' AS line
    FROM product_csv_lines
), split AS (
    SELECT file_id, line_no,
           CASE WHEN regexp_full_match(line, '(("([^"]|"")*"|[^",]*),)+') THEN [
               nullif(if(field[1] = '"', replace(field[2:-3], '""', '"'), field[:-2]), '')
               FOR field IN regexp_extract_all(line, '("([^"]|"")*"|[^",]*),')
           ] END AS fields
    FROM terminated
    WHERE line <> ','
), matched AS (
    SELECT file_id, body.line_no, list_reverse(head.fields) AS header,
           CASE WHEN len(body.fields) = len(head.fields) THEN list_reverse(body.fields) END AS cells
    FROM split body LEFT JOIN (SELECT * FROM split WHERE line_no = 1) head USING (file_id)
    WHERE body.line_no <> 1
)
SELECT file_id, line_no,
       cells[list_position(header, 'product_id')] AS product_id,
       cells[list_position(header, 'product_name')] AS product_name,
       cells[list_position(header, 'category')] AS category,
       cells[list_position(header, 'subcategory')] AS subcategory,
       TRY_CAST(regexp_extract(cells[list_position(header, 'cost_price')],
                               '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$') AS DECIMAL(12, 2)) AS cost_price,
       cells IS NULL AS malformed
FROM matched
