-- Each view's longest chain of views below it; none if it reaches a cycle.
WITH RECURSIVE views AS (
    SELECT translate("catalog" || '.' || "schema" || '.' || d.name,
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS view_name,
           max(d.id) AS eol_id, arg_max(sql_definition, d.id) AS body
    FROM eol_definitions d JOIN projects p ON p.id = project_id GROUP BY ALL
),
links AS (
    SELECT DISTINCT view_name, lower(name) AS source
    FROM (SELECT view_name, unnest(regexp_extract_all(body, '\b(?i:from|join)[\t-\r\x85\pZ]+([\w.]+)', 1)) AS name FROM views)
    WHERE lower(name) IN (SELECT view_name FROM views)
),
reach AS (FROM links UNION SELECT r.view_name, l.source FROM reach r JOIN links l ON l.view_name = r.source),
blocked AS (SELECT view_name FROM reach WHERE source IN (SELECT source FROM reach WHERE source = view_name)),
depths AS (
    SELECT view_name, 0 AS depth FROM views WHERE view_name NOT IN (SELECT view_name FROM links)
    UNION
    SELECT l.view_name, depth + 1 FROM depths d JOIN links l ON l.source = d.view_name
    WHERE l.view_name NOT IN (FROM blocked)
)
SELECT view_name, eol_id, (SELECT count(*) FROM links l WHERE l.view_name = v.view_name)::INTEGER AS sources,
       (SELECT max(depth) FROM depths d WHERE d.view_name = v.view_name) AS wave
FROM views v
