-- The filled cells of one experiment's wide run table.
WITH runs AS (
    SELECT DISTINCT * FROM experiment_runs WHERE experiment_id IN (
        SELECT experiment_id FROM experiments WHERE name = '/Teams/basket/ranker' AND lifecycle_stage <> 'deleted')
),
entries AS (
    SELECT run_id, 'metric_' || key AS column_name, place, value AS metric_value, NULL AS param_value
    FROM (SELECT run_id, generate_subscripts(data.metrics, 1) AS place, unnest(data.metrics, recursive := true) FROM runs)
    UNION ALL
    SELECT run_id, 'param_' || key, place, NULL, value
    FROM (SELECT run_id, generate_subscripts(data.params, 1) AS place, unnest(data.params, recursive := true) FROM runs)
),
cells AS (
    FROM entries WHERE column_name IS NOT NULL
    QUALIFY place = max(place) OVER (PARTITION BY run_id, column_name)
        AND (metric_value IS NOT NULL OR param_value IS NOT NULL)
)
SELECT run_id, coalesce(column_name, '') AS column_name, info.run_name, nullif(info.status, '') AS status,
       epoch_ms(info.start_time) AS start_time, epoch_ms(nullif(info.end_time, 0)) AS end_time, metric_value, param_value
FROM runs LEFT JOIN cells USING (run_id)
