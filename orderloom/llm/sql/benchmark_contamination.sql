WITH split AS (
    SELECT is_item, id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION SELECT true, item_id, text FROM benchmark)
), shingles AS (
    SELECT DISTINCT is_item, id,
           unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM split
    WHERE len(words) > 0
), items AS (
    SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS item_size FROM shingles WHERE is_item
), matches AS (
    SELECT id AS doc_id, item_id, count(*) / item_size AS share
    FROM shingles
    JOIN items USING (shingle)
    WHERE NOT is_item
    GROUP BY id, item_id, item_size
    HAVING share >= 0.8
    UNION ALL
    SELECT document.id, item.id, 1
    FROM split AS document
    JOIN split AS item ON contains(' ' || array_to_string(document.words, ' ') || ' ',
                                   ' ' || array_to_string(item.words, ' ') || ' ')
    WHERE NOT document.is_item AND item.is_item AND len(item.words) BETWEEN 1 AND 4
)
SELECT doc_id, count(share) > 0 AS contaminated, coalesce(max(share), 0) AS containment,
       coalesce(list(item_id ORDER BY item_id) FILTER (item_id IS NOT NULL), []) AS item_ids
FROM documents
LEFT JOIN matches USING (doc_id)
GROUP BY doc_id
