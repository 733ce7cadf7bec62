-- The columns of each experiment's wide model table, in display order.
WITH names AS (
    SELECT DISTINCT experiment_id, standard,
           unnest(list_concat(standard, [coalesce(nullif(m.dataset_name, '') || '_', '') || m.key FOR m IN info.metrics],
                              ['param_' || p.key FOR p IN info.parameters])) AS column_name
    FROM (SELECT *, ['model_id', 'model_name', 'creation_timestamp', 'last_updated_timestamp', 'user_id', 'description']
                    AS standard FROM logged_models)
),
grouped AS (
    SELECT *, CASE WHEN list_contains(standard, column_name) THEN 1 WHEN starts_with(column_name, 'param_') THEN 4
                   WHEN regexp_matches(lower(column_name), '^(train|validation|val|test|eval|evaluation)_') THEN 2
                   ELSE 3 END AS part
    FROM names WHERE column_name IS NOT NULL
)
SELECT experiment_id, column_name, ['standard', 'dataset', 'general', 'parameter'][part] AS column_group,
       (row_number() OVER (PARTITION BY experiment_id ORDER BY part, list_position(standard, column_name),
                           if(part = 2, split_part(column_name, '_', 1), ''), column_name))::INTEGER AS ordinal
FROM grouped
