-- Links to missing projects, missing definitions and definitions of other projects.
SELECT 'eol' AS entity, id, 'project_missing' AS problem, name, project_id AS referenced_id
FROM eol_definitions WHERE project_id NOT IN (SELECT id FROM projects)
UNION ALL
SELECT 'lookup', id, 'project_missing', name, project_id
FROM feature_lookups WHERE project_id NOT IN (SELECT id FROM projects)
UNION ALL
SELECT 'lookup', id, 'eol_missing', name, eol_id
FROM feature_lookups WHERE eol_id IS NOT NULL AND eol_id NOT IN (SELECT id FROM eol_definitions)
UNION ALL
SELECT 'lookup', l.id, 'eol_of_other_project', l.name, eol_id
FROM feature_lookups l JOIN eol_definitions d ON d.id = eol_id AND d.project_id <> l.project_id
