-- The views that read each view, found by walking every path without repeats.
WITH RECURSIVE views AS (
    SELECT translate("catalog" || '.' || "schema" || '.' || d.name,
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS view_name,
           max(d.id) AS eol_id, arg_max(sql_definition, d.id) AS body, arg_max(project_id, d.id) AS project_id
    FROM eol_definitions d JOIN projects p ON p.id = project_id GROUP BY ALL
),
links AS (
    SELECT DISTINCT view_name AS reader, project_id, lower(name) AS source
    FROM (SELECT *, unnest(regexp_extract_all(body, '\b(?i:from|join)[\t-\r\x85\pZ]+([\w.]+)', 1)) AS name FROM views)
),
paths AS (
    SELECT source AS view_name, reader, project_id, [source, reader] AS path FROM links WHERE source <> reader
    UNION ALL
    SELECT view_name, l.reader, l.project_id, list_append(path, l.reader)
    FROM paths p JOIN links l ON l.source = p.reader WHERE NOT list_contains(path, l.reader)
),
dependents AS (SELECT view_name, reader, project_id, min(len(path)) - 1 AS distance FROM paths GROUP BY ALL)
SELECT view_name, eol_id, count(*) FILTER (distance = 1) AS direct_dependents, count(reader) AS all_dependents,
       count(DISTINCT d.project_id) AS affected_projects, coalesce(max(distance), 0)::INTEGER AS farthest
FROM views LEFT JOIN dependents d USING (view_name)
GROUP BY ALL
