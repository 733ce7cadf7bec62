-- Every stored or created definition, followed through the requests of its project one at a time.
WITH RECURSIVE requests AS (
    SELECT *, row_number() OVER (PARTITION BY project_id ORDER BY request_id) AS turn
    FROM (SELECT DISTINCT request_id, action, project_id, name, nullif(old_name, '') AS old_name, sql_definition
          FROM write_requests
          WHERE project_id IS NOT NULL AND name <> ''
            AND (action = 'delete_eol' OR action = 'save_eol' AND sql_definition <> ''))
),
states AS (
    (SELECT 'stored' AS origin, id AS origin_id, project_id, 0::BIGINT AS turn, name, sql_definition FROM eol_definitions
     UNION ALL
     SELECT 'created', request_id, project_id, turn, name, sql_definition
     FROM requests WHERE action = 'save_eol' AND old_name IS NULL)
    UNION ALL
    SELECT origin, origin_id, s.project_id, r.turn,
           CASE WHEN action = 'delete_eol' THEN nullif(s.name, r.name) WHEN old_name = s.name THEN r.name ELSE s.name END,
           CASE WHEN action = 'save_eol' AND old_name = s.name THEN r.sql_definition ELSE s.sql_definition END
    FROM states s JOIN requests r ON r.project_id = s.project_id AND r.turn = s.turn + 1
    WHERE s.name IS NOT NULL
),
last_states AS (FROM states QUALIFY turn = max(turn) OVER (PARTITION BY origin, origin_id))
SELECT origin, origin_id,
       CASE origin WHEN 'stored' THEN origin_id ELSE (SELECT greatest(max(id), 0) FROM eol_definitions)
           + row_number() OVER (PARTITION BY origin ORDER BY origin_id) END AS id,
       project_id, name, sql_definition
FROM last_states WHERE name IS NOT NULL
