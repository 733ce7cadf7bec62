-- The runs' metrics, replaced or added to by the latest logged points.
WITH listed AS (
    FROM (SELECT run_id, generate_subscripts(data.metrics, 1) AS place, unnest(data.metrics, recursive := true)
          FROM experiment_runs)
    WHERE key IS NOT NULL QUALIFY row_number() OVER (PARTITION BY run_id, key ORDER BY place DESC) = 1
),
logged AS (
    FROM metric_points WHERE run_id IN (SELECT run_id FROM experiment_runs) AND key <> '' AND value IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY run_id, key ORDER BY step DESC NULLS LAST, "timestamp" DESC NULLS LAST, value DESC) = 1
)
SELECT run_id, key, coalesce(logged.value, listed.value) AS value, step,
       CASE WHEN logged.value IS NULL THEN 'kept' WHEN place IS NULL THEN 'inserted' ELSE 'updated' END AS outcome
FROM listed FULL JOIN logged USING (run_id, key)
