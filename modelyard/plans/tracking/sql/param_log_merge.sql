-- The first value of every run parameter, and the requests that disagree with it.
WITH listed AS (
    SELECT run_id, generate_subscripts(data.params, 1) AS place, unnest(data.params, recursive := true) FROM experiment_runs
),
logged AS (
    SELECT DISTINCT run_id, param_key, param_value, request_id FROM write_requests
    WHERE action = 'log_param' AND run_id IS NOT NULL AND param_key <> ''
),
kept AS (
    FROM (SELECT run_id, key AS param_key, value AS param_value, NULL::BIGINT AS set_by, place
          FROM listed WHERE key IS NOT NULL
          UNION ALL SELECT *, NULL FROM logged)
    QUALIFY row_number() OVER (PARTITION BY run_id, param_key ORDER BY set_by NULLS FIRST, place DESC) = 1
)
SELECT run_id, param_key, kept.param_value, set_by,
       count(request_id) FILTER (logged.param_value IS DISTINCT FROM kept.param_value) AS conflicts
FROM kept LEFT JOIN logged USING (run_id, param_key)
GROUP BY ALL
