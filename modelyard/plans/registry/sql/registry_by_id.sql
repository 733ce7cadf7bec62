-- The projects and lookups that requests name.
SELECT 'project' AS entity, project_id AS id, count(DISTINCT request_id) AS requests, p.id IS NOT NULL AS found,
       p.name, p."catalog", p."schema", NULL::BIGINT AS eol_id, NULL::VARCHAR[] AS features
FROM write_requests LEFT JOIN projects p ON p.id = project_id WHERE project_id IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'lookup', lookup_id, count(DISTINCT request_id), l.id IS NOT NULL, l.name, NULL, NULL, l.eol_id, l.features
FROM write_requests LEFT JOIN feature_lookups l ON l.id = lookup_id WHERE lookup_id IS NOT NULL GROUP BY ALL
