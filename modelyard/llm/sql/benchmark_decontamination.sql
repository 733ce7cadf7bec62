-- The words of each document that lie in ten consecutive words of a benchmark item, or in a whole shorter item.
WITH texts AS (
    SELECT doc_id, item_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
),
runs AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id, item_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM (SELECT doc_id, item_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
),
windows AS (SELECT item_id, run FROM runs WHERE item_id IS NOT NULL AND (len(run) = 10 OR place = 0)),
hits AS (
    SELECT doc_id, w.item_id, unnest(range(place, place + size)) AS place
    FROM (SELECT *, unnest((SELECT list(DISTINCT len(run)) FROM windows)) AS size FROM runs WHERE doc_id IS NOT NULL) d
    JOIN windows w ON w.run = d.run[:size] AND len(w.run) = size
),
totals AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items FROM hits GROUP BY doc_id
),
spans AS (
    SELECT doc_id, {'start': min(place)::INTEGER, 'end': max(place)::INTEGER + 1} AS span
    FROM (SELECT *, place - dense_rank() OVER (PARTITION BY doc_id ORDER BY place) AS stretch FROM hits)
    GROUP BY doc_id, stretch
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, items IS NOT NULL AS contaminated,
       coalesce((SELECT list_sort(list(span)) FROM spans s WHERE s.doc_id = t.doc_id), []) AS spans
FROM texts t LEFT JOIN totals USING (doc_id)
WHERE doc_id IS NOT NULL
