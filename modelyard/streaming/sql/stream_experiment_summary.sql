-- Each live experiment's runs by their latest status.
WITH updates AS (
    SELECT run_id, arg_max(status, request_id) AS new_status FROM write_requests
    WHERE action = 'update_run' AND status <> '' GROUP BY ALL
),
runs AS (
    SELECT DISTINCT run_id, experiment_id, new_status, coalesce(new_status, info.status) AS status
    FROM experiment_runs LEFT JOIN updates USING (run_id)
)
SELECT experiment_id, count(run_id) AS total_runs, count(*) FILTER (status = 'FINISHED') AS completed_runs,
       count(*) FILTER (status = 'FAILED') AS failed_runs, count(*) FILTER (status = 'RUNNING') AS running_runs,
       count(new_status) AS updated_runs
FROM experiments LEFT JOIN runs USING (experiment_id) WHERE lifecycle_stage <> 'deleted'
GROUP BY ALL
