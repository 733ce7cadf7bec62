-- The runs after creations and partial updates.
WITH created AS (
    SELECT r.*, experiment_id
    FROM write_requests r JOIN experiments e ON e.name = experiment_name AND lifecycle_stage <> 'deleted'
    WHERE action = 'create_run' AND run_id IS NOT NULL AND run_id NOT IN (SELECT run_id FROM experiment_runs)
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY request_id) = 1
),
runs AS (
    SELECT DISTINCT run_id, experiment_id, info.run_name, info.status, info.start_time, info.end_time,
           len(data.tags) AS tags, NULL::BIGINT AS created_by
    FROM experiment_runs
    UNION ALL
    SELECT run_id, experiment_id, name, 'RUNNING', epoch_us(requested_at) // 1000, NULL, len(tags), request_id FROM created
)
SELECT r.run_id, experiment_id, run_name,
       coalesce(arg_max(u.status, request_id) FILTER (u.status <> ''), any_value(r.status)) AS status, start_time,
       coalesce(arg_max(epoch_us(u.end_time) // 1000, request_id), any_value(r.end_time)) AS end_time,
       coalesce(r.tags, 0)::INTEGER AS tag_count
FROM runs r
LEFT JOIN write_requests u
    ON u.run_id = r.run_id AND action = 'update_run' AND (created_by IS NULL OR request_id > created_by)
GROUP BY ALL
