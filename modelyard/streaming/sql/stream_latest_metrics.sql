-- The last point of each run and metric.
SELECT run_id, key, value, step, epoch_ms("timestamp") AS logged_at
FROM metric_points WHERE key <> '' AND value IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY run_id, key ORDER BY step DESC NULLS LAST, "timestamp" DESC NULLS LAST, value DESC) = 1
