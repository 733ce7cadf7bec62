-- Each experiment's metric columns by the dataset that their names start with.
WITH names AS (
    SELECT DISTINCT experiment_id,
           unnest([coalesce(nullif(m.dataset_name, '') || '_', '') || m.key FOR m IN info.metrics]) AS full_name
    FROM logged_models
),
prefixed AS (
    SELECT *, nullif(regexp_extract(full_name, '(?i)^(train|validation|val|test|eval|evaluation)_', 1), '') AS prefix
    FROM names
    WHERE NOT starts_with(full_name, 'param_') AND full_name NOT IN (
        'model_id', 'model_name', 'creation_timestamp', 'last_updated_timestamp', 'user_id', 'description')
)
SELECT experiment_id, full_name, coalesce(prefix, 'general') AS dataset,
       if(prefix IS NULL, full_name, full_name[len(prefix) + 2:]) AS metric_name,
       count(*) OVER (PARTITION BY experiment_id, prefix) AS dataset_size
FROM prefixed
