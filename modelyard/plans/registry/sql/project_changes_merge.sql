-- The projects after all requests; new ids follow the highest stored one in request order.
WITH complete AS (
    SELECT DISTINCT request_id, action, project_id, name, description, "catalog", "schema", git_url, training_notebook
    FROM write_requests
    WHERE (name || description || "catalog" || "schema" || git_url || training_notebook) IS NOT NULL
),
versions AS (
    SELECT NULL::BIGINT AS request_id, * FROM projects
    UNION ALL
    SELECT * EXCLUDE (action) FROM complete WHERE action = 'update_project' AND project_id IN (SELECT id FROM projects)
)
SELECT 'stored' AS origin, id AS origin_id, * EXCLUDE (request_id)
FROM versions
WHERE NOT EXISTS (FROM write_requests WHERE action = 'delete_project' AND project_id = id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY request_id DESC NULLS LAST) = 1
UNION ALL
SELECT 'created', request_id, (SELECT greatest(max(id), 0) FROM projects) + row_number() OVER (ORDER BY request_id),
       * EXCLUDE (request_id, action, project_id)
FROM complete WHERE action = 'create_project'
