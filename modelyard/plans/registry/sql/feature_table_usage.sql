-- Who lists each feature table.
WITH listed AS (
    SELECT *, translate(regexp_replace(entry, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS table_name
    FROM (SELECT *, unnest(features) AS entry FROM feature_lookups)
)
SELECT table_name, count(*) AS entries, count(DISTINCT id) AS lookups, count(DISTINCT project_id) AS projects,
       count(DISTINCT eol_id) AS spines
FROM listed WHERE table_name <> '' GROUP BY table_name
