-- What each name listed in a lookup stands for.
WITH entries AS (
    SELECT id AS lookup_id, (generate_subscripts(features, 1) - 1)::INTEGER AS entry_index, unnest(features) AS table_name
    FROM feature_lookups
),
keyed AS (
    SELECT *, translate(regexp_replace(table_name, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM entries
),
defined AS (
    SELECT translate("catalog" || '.' || "schema" || '.' || d.name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    FROM eol_definitions d JOIN projects p ON p.id = project_id
)
SELECT lookup_id, entry_index, table_name,
       CASE WHEN coalesce(key, '') = '' THEN 'blank'
            WHEN len(string_split(key, '.')) <> 3 OR list_contains(string_split(key, '.'), '') THEN 'malformed'
            WHEN key IN ('spark_catalog.shop.customer_features', 'spark_catalog.shop.observations') THEN 'table'
            WHEN key IN (FROM defined) THEN 'view' ELSE 'missing' END AS status
FROM keyed
