-- The rows, columns and filled cells of each live experiment's wide run table and wide model table.
WITH records AS (
    SELECT DISTINCT experiment_id, 'runs' AS entity, run_id AS id, data.params,
           [{'key': m.key, 'value': m.value, 'dataset_name': 'metric'} FOR m IN data.metrics] AS metrics
    FROM experiment_runs
    UNION ALL
    SELECT experiment_id, 'models', model_id, info.parameters, info.metrics FROM logged_models
),
entries AS (
    SELECT experiment_id, entity, id, coalesce(nullif(dataset_name, '') || '_', '') || key AS name,
           len(coalesce(dataset_name, '')) AS strength, place, value IS NOT NULL AS is_filled
    FROM (SELECT *, generate_subscripts(metrics, 1) AS place, unnest(metrics, recursive := true) FROM records)
    UNION ALL
    SELECT experiment_id, entity, id, 'param_' || key, 1e18::BIGINT, place, value IS NOT NULL
    FROM (SELECT *, generate_subscripts(params, 1) AS place, unnest(params, recursive := true) FROM records)
),
cells AS (
    FROM entries
    WHERE name NOT IN ('model_id', 'model_name', 'creation_timestamp', 'last_updated_timestamp', 'user_id', 'description')
    QUALIFY strength = max(strength) OVER (PARTITION BY experiment_id, entity, name)
        AND place = max(place) OVER (PARTITION BY entity, id, name, strength)
)
SELECT experiment_id, entity, coalesce(records, 0) AS row_count, coalesce(names, []) AS column_names,
       coalesce(filled, 0) AS filled_cells
FROM (SELECT experiment_id, unnest(['runs', 'models']) AS entity FROM experiments WHERE lifecycle_stage <> 'deleted')
LEFT JOIN (SELECT experiment_id, entity, count(*) AS records FROM records GROUP BY ALL) USING (experiment_id, entity)
LEFT JOIN (SELECT experiment_id, entity, list_sort(list(DISTINCT name)) AS names, count(*) FILTER (is_filled) AS filled
           FROM cells GROUP BY ALL) USING (experiment_id, entity)
