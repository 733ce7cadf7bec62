WITH points AS (SELECT * FROM metric_points WHERE timestamp > 0 AND timestamp < epoch_ms(TIMESTAMP '9999-01-01'))
SELECT run_id, experiment_id, epoch_ms(max(timestamp)) AS last_logged_at,
    epoch_ms(max(timestamp)) + INTERVAL 24 HOUR AS due_at, max(step) AS last_step
FROM points JOIN experiment_runs USING (run_id)
WHERE info.status = 'RUNNING'
GROUP BY run_id, experiment_id
HAVING due_at < (SELECT epoch_ms(max(timestamp)) FROM points)
