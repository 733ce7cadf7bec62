-- The lookups after creations, updates and deletions, with cleaned table lists and parsed definition ids.
WITH stripped AS (
    SELECT DISTINCT request_id, action, lookup_id, project_id, name,
           regexp_replace(eol_id_text, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS id_text,
           [regexp_replace(entry, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') FOR entry IN features] AS entries
    FROM write_requests
),
requests AS (
    SELECT *, CASE WHEN regexp_full_match(id_text, '[+-]?[0-9]+') THEN try_cast(id_text AS BIGINT) END AS eol_id,
           coalesce([entry FOR entry IN entries IF entry <> ''], []) AS features
    FROM stripped
),
updates AS (
    FROM requests WHERE action = 'update_lookup' AND name <> '' AND id_text IS NOT NULL
    QUALIFY request_id = max(request_id) OVER (PARTITION BY lookup_id)
)
SELECT 'stored' AS origin, id AS origin_id, id, l.project_id,
       if(u.request_id IS NULL, l.eol_id, u.eol_id) AS eol_id, if(u.request_id IS NULL, l.name, u.name) AS name,
       if(u.request_id IS NULL, l.features, u.features) AS features
FROM feature_lookups l LEFT JOIN updates u ON u.lookup_id = id
WHERE NOT EXISTS (FROM requests d WHERE d.action = 'delete_lookup' AND d.lookup_id = id)
UNION ALL
SELECT 'created', request_id,
       (SELECT greatest(max(id), 0) FROM feature_lookups) + row_number() OVER (ORDER BY request_id),
       project_id, eol_id, coalesce(name, ''), features
FROM requests WHERE action = 'create_lookup' AND project_id IS NOT NULL
