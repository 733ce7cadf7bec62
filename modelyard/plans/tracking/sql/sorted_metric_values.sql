-- All finite points of each experiment's metrics, in order.
SELECT experiment_id, key, list(value ORDER BY value)
FROM metric_points JOIN (SELECT DISTINCT run_id, experiment_id FROM experiment_runs) USING (run_id)
WHERE isfinite(value) GROUP BY ALL
