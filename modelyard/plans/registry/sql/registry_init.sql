-- The columns of the three registry tables after loading.
WITH described AS (
    SELECT 'project' AS table_name, count(*) AS row_count,
           ['id', 'name', 'description', 'catalog', 'schema', 'git_url', 'training_notebook'] AS names,
           [count(id), count(name), count(description), count("catalog"), count("schema"), count(git_url),
            count(training_notebook)] AS filled
    FROM projects
    UNION ALL
    SELECT 'eol_definition', count(*), ['id', 'project_id', 'name', 'sql_definition'],
           [count(id), count(project_id), count(name), count(sql_definition)]
    FROM eol_definitions
    UNION ALL
    SELECT 'feature_lookups', count(*), ['id', 'project_id', 'eol_id', 'name', 'features'],
           [count(id), count(project_id), count(eol_id), count(name), count(features)]
    FROM feature_lookups
)
SELECT table_name, column_name, ordinal::INTEGER AS ordinal,
       CASE WHEN column_name IN ('id', 'project_id', 'eol_id') THEN 'bigint'
            WHEN column_name = 'features' THEN 'array<string>' ELSE 'string' END AS data_type,
       column_name NOT IN ('eol_id', 'features') AS required, row_count, row_count - filled[ordinal] AS null_count
FROM (SELECT *, unnest(names) AS column_name, generate_subscripts(names, 1) AS ordinal FROM described)
