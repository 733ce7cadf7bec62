-- For each document, the longest and then first of those with the same text, white space aside.
SELECT doc_id, first(doc_id) OVER in_order AS keep_id, count(*) OVER (PARTITION BY bare) AS group_size,
       row_number() OVER in_order = 1 AS kept, sha256(bare) AS text_sha256
FROM (SELECT doc_id, coalesce(text, '') AS whole, regexp_replace(whole, '[ \t-\r]', '', 'g') AS bare FROM documents)
WINDOW in_order AS (PARTITION BY bare ORDER BY length(whole) DESC, doc_id NULLS LAST)
