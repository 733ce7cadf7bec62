-- Each definition's view name, and the definitions that claim the same view.
SELECT *, count(*) OVER same_view AS claims, eol_id = max(eol_id) OVER same_view AS is_current
FROM (SELECT d.id AS eol_id, project_id, p.name AS project_name, "catalog" || '.' || "schema" || '.' || d.name AS view_name
      FROM eol_definitions d JOIN projects p ON p.id = project_id)
WINDOW same_view AS (PARTITION BY translate(view_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
