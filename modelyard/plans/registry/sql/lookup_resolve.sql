-- Each lookup's listed tables, and the name of its definition if that belongs to the same project.
WITH entries AS (SELECT id, generate_subscripts(features, 1) AS place, unnest(features) AS table_name FROM feature_lookups)
SELECT l.id AS lookup_id, (coalesce(place, 0) - 1)::INTEGER AS entry_index, l.name AS lookup_name, l.project_id, eol_id,
       d.name AS eol_name, table_name
FROM feature_lookups l
LEFT JOIN entries e ON e.id = l.id
LEFT JOIN eol_definitions d ON d.id = eol_id AND d.project_id = l.project_id
