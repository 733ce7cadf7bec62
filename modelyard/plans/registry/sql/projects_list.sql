-- The projects with their place by name, then id.
SELECT id, row_number() OVER (ORDER BY name, id) AS ordinal, * EXCLUDE (id) FROM projects
