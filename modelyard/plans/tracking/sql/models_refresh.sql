-- The filled cells of one experiment's wide model table.
WITH models AS (
    FROM logged_models WHERE experiment_id IN (
        SELECT experiment_id FROM experiments WHERE name = '/Teams/basket/ranker' AND lifecycle_stage <> 'deleted')
),
entries AS (
    SELECT model_id, coalesce(nullif(dataset_name, '') || '_', '') || key AS column_name,
           len(coalesce(dataset_name, '')) AS strength, place, value AS metric_value, NULL AS param_value
    FROM (SELECT model_id, generate_subscripts(info.metrics, 1) AS place, unnest(info.metrics, recursive := true) FROM models)
    UNION ALL
    SELECT model_id, 'param_' || key, 1e18::BIGINT, place, NULL, value
    FROM (SELECT model_id, generate_subscripts(info.parameters, 1) AS place, unnest(info.parameters, recursive := true)
          FROM models)
),
cells AS (
    FROM entries
    WHERE column_name NOT IN (
        'model_id', 'model_name', 'creation_timestamp', 'last_updated_timestamp', 'user_id', 'description')
    QUALIFY strength = max(strength) OVER (PARTITION BY column_name)
        AND place = max(place) OVER (PARTITION BY model_id, column_name, strength)
        AND (metric_value IS NOT NULL OR param_value IS NOT NULL)
)
SELECT model_id, coalesce(column_name, '') AS column_name, info.name AS model_name, metric_value, param_value
FROM models LEFT JOIN cells USING (model_id)
