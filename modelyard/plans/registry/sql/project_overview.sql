-- Each project's definitions and lookups.
SELECT p.id AS project_id, p.name AS project_name,
       (SELECT count(*) FROM eol_definitions d WHERE d.project_id = p.id) AS definitions,
       (SELECT count(*) FROM eol_definitions d ANTI JOIN feature_lookups l ON l.eol_id = d.id
        WHERE d.project_id = p.id) AS unused_definitions,
       (SELECT count(*) FROM feature_lookups l WHERE l.project_id = p.id) AS lookups,
       (SELECT count(*) FROM feature_lookups l JOIN eol_definitions d ON d.id = l.eol_id AND d.project_id = l.project_id
        WHERE l.project_id = p.id AND regexp_matches(array_to_string(features, ''), '[^\t-\r\x85\pZ]')) AS ready_lookups
FROM projects p
