-- Each lookup, taken through its updates, additions and removals one at a time, and the created ones.
WITH RECURSIVE stripped AS (
    SELECT DISTINCT request_id, action, lookup_id, project_id, name, list_index::BIGINT + 1 AS removed,
           nullif("catalog", '') || '.' || nullif("schema", '') || '.' || nullif(table_name, '') AS added,
           regexp_replace(eol_id_text, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS id_text,
           [regexp_replace(entry, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') FOR entry IN features] AS entries
    FROM write_requests
),
requests AS (
    SELECT *, CASE WHEN regexp_full_match(id_text, '[+-]?[0-9]+') THEN try_cast(id_text AS BIGINT) END AS eol_id,
           coalesce([entry FOR entry IN entries IF entry <> ''], []) AS features
    FROM stripped
),
changes AS (
    SELECT *, action = 'update_lookup' AS is_update, row_number() OVER (PARTITION BY lookup_id ORDER BY request_id) AS turn
    FROM requests
    WHERE action IN ('add_table', 'remove_table') OR (action = 'update_lookup' AND name <> '' AND id_text IS NOT NULL)
),
states AS (
    SELECT id, project_id, eol_id, name, features, 0::BIGINT AS turn FROM feature_lookups
    UNION ALL
    SELECT s.id, s.project_id, if(is_update, c.eol_id, s.eol_id), if(is_update, c.name, s.name),
           CASE WHEN is_update THEN c.features
                WHEN action = 'remove_table' THEN list_filter(s.features, lambda entry, place: place IS DISTINCT FROM removed)
                WHEN added IS NULL OR list_contains(s.features, added) THEN s.features
                ELSE list_append(coalesce(s.features, []), added) END,
           c.turn
    FROM states s JOIN changes c ON c.lookup_id = s.id AND c.turn = s.turn + 1
)
SELECT 'stored' AS origin, id AS origin_id, id, project_id, eol_id, name, features FROM states
WHERE NOT EXISTS (FROM requests d WHERE d.action = 'delete_lookup' AND d.lookup_id = id)
QUALIFY turn = max(turn) OVER (PARTITION BY id)
UNION ALL
SELECT 'created', request_id,
       (SELECT greatest(max(id), 0) FROM feature_lookups) + row_number() OVER (ORDER BY request_id),
       project_id, eol_id, coalesce(name, ''), features
FROM requests WHERE action = 'create_lookup' AND project_id IS NOT NULL
