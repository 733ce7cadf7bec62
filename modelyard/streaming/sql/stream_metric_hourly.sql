-- Hourly statistics of each experiment's metrics.
SELECT experiment_id, key, date_trunc('hour', epoch_ms("timestamp")) AS hour_start, count(*) AS points,
       count(*) - count(finite) AS broken_points, min(finite) AS min_value, max(finite) AS max_value,
       avg(finite) AS mean_value
FROM (SELECT *, if(isfinite(value), value, NULL) AS finite FROM metric_points WHERE "timestamp" IS NOT NULL)
JOIN (SELECT DISTINCT run_id, experiment_id FROM experiment_runs) USING (run_id)
GROUP BY ALL
