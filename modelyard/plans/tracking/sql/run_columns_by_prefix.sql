-- How full each metric and parameter column is within an experiment.
WITH entries AS (
    SELECT run_id, experiment_id, 'metric' AS kind, key, place, NOT isnan(value) AS has_value
    FROM (SELECT *, generate_subscripts(data.metrics, 1) AS place, unnest(data.metrics, recursive := true)
          FROM experiment_runs)
    UNION ALL
    SELECT run_id, experiment_id, 'param', key, place, value IS NOT NULL
    FROM (SELECT *, generate_subscripts(data.params, 1) AS place, unnest(data.params, recursive := true)
          FROM experiment_runs)
)
SELECT experiment_id, kind || '_' || key AS column_name, kind, count(*) AS runs_with_key,
       count(*) FILTER (has_value) AS runs_with_value
FROM (FROM entries WHERE key IS NOT NULL QUALIFY row_number() OVER (PARTITION BY run_id, kind, key ORDER BY place DESC) = 1)
GROUP BY ALL
