-- The metric pairs and parameters that occur, and those whose column names clash.
WITH entries AS (
    SELECT model_id, 'metric' AS kind, coalesce(dataset_name, '') AS dataset_name, key
    FROM (SELECT model_id, unnest(info.metrics, recursive := true) FROM logged_models)
    UNION ALL
    SELECT model_id, 'param', '', key FROM (SELECT model_id, unnest(info.parameters, recursive := true) FROM logged_models)
),
named AS (
    SELECT kind, dataset_name, key, concat_ws('_', nullif(kind, 'metric'), nullif(dataset_name, ''), key) AS column_name,
           count(DISTINCT model_id) AS models
    FROM entries WHERE key IS NOT NULL GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY column_name) > 1 OR column_name IN (
    'model_id', 'model_name', 'creation_timestamp', 'last_updated_timestamp', 'user_id', 'description') AS clashes
FROM named
