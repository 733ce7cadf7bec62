-- Each distinct registry request with the first argument that it lacks.
WITH checked AS (
    SELECT DISTINCT request_id, action, CASE
        WHEN action IN ('update_project', 'delete_project', 'save_eol', 'delete_eol', 'create_lookup')
            AND project_id IS NULL THEN 'project_id'
        WHEN action IN ('update_lookup', 'delete_lookup', 'add_table', 'remove_table')
            AND lookup_id IS NULL THEN 'lookup_id'
        WHEN action IN ('create_project', 'update_project') THEN CASE
            WHEN name IS NULL THEN 'name'
            WHEN description IS NULL THEN 'description'
            WHEN "catalog" IS NULL THEN 'catalog'
            WHEN "schema" IS NULL THEN 'schema'
            WHEN git_url IS NULL THEN 'git_url'
            WHEN training_notebook IS NULL THEN 'training_notebook' END
        WHEN action IN ('save_eol', 'delete_eol', 'update_lookup') AND coalesce(name, '') = '' THEN 'name'
        WHEN action = 'save_eol' AND coalesce(sql_definition, '') = '' THEN 'sql_definition'
        WHEN action = 'update_lookup' AND eol_id_text IS NULL THEN 'eol_id_text'
        WHEN action = 'add_table' AND coalesce("catalog", '') = '' THEN 'catalog'
        WHEN action = 'add_table' AND coalesce("schema", '') = '' THEN 'schema'
        WHEN action = 'add_table' AND coalesce(table_name, '') = '' THEN 'table_name'
        WHEN action = 'remove_table' AND list_index IS NULL THEN 'list_index' END AS lacking
    FROM write_requests
    WHERE action IN ('create_project', 'update_project', 'delete_project', 'save_eol', 'delete_eol',
                     'create_lookup', 'update_lookup', 'delete_lookup', 'add_table', 'remove_table')
)
SELECT request_id, action, lacking IS NULL AS accepted, lacking FROM checked
