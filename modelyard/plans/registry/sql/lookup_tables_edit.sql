-- Each lookup's table list, taken through its additions and removals one at a time.
WITH RECURSIVE edits AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY request_id) AS turn
    FROM (SELECT DISTINCT request_id, lookup_id AS id,
                 CASE action WHEN 'add_table'
                     THEN nullif("catalog", '') || '.' || nullif("schema", '') || '.' || nullif(table_name, '') END AS added,
                 CASE action WHEN 'remove_table' THEN list_index::BIGINT + 1 END AS removed
          FROM write_requests WHERE action IN ('add_table', 'remove_table'))
),
states AS (
    SELECT id, 0::BIGINT AS turn, coalesce(features, []) AS features, 0::BIGINT AS edits_applied FROM feature_lookups
    UNION ALL
    SELECT s.id, e.turn,
           CASE WHEN added IS NOT NULL AND NOT list_contains(features, added) THEN list_append(features, added)
                ELSE list_filter(features, lambda entry, place: place IS DISTINCT FROM removed) END AS edited,
           edits_applied + abs(len(edited) - len(features))
    FROM states s JOIN edits e ON e.id = s.id AND e.turn = s.turn + 1
)
SELECT id, features, edits_applied FROM states QUALIFY turn = max(turn) OVER (PARTITION BY id)
