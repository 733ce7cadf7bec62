-- The stored definitions that edits address by project and old name.
SELECT project_id, name, count(id) AS matches, min(id) AS eol_id, arg_min(sql_definition, id) AS sql_definition
FROM (SELECT DISTINCT project_id, old_name AS name FROM write_requests
      WHERE action = 'save_eol' AND project_id IS NOT NULL AND old_name <> '')
LEFT JOIN eol_definitions USING (project_id, name)
GROUP BY ALL
