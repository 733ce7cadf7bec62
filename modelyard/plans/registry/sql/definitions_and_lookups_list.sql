-- Definitions and lookups with their place by name, overall and within their project.
SELECT *, row_number() OVER (PARTITION BY entity ORDER BY name, id) AS ordinal,
       row_number() OVER (PARTITION BY entity, project_id ORDER BY name, id) AS project_ordinal
FROM (SELECT 'eol' AS entity, id, project_id, name FROM eol_definitions
      UNION ALL SELECT 'lookup', id, project_id, name FROM feature_lookups)
