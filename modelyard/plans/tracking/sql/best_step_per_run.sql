-- Where each run's validation loss was lowest.
WITH points AS (FROM metric_points WHERE step IS NOT NULL AND isfinite(value)),
best AS (
    SELECT run_id, first(step ORDER BY value, step) AS best_step, min(value) AS best_val_loss, max(step) AS last_step
    FROM points WHERE key = 'val_loss' GROUP BY ALL
)
SELECT best.*, count(DISTINCT step) FILTER (key = 'val_loss' AND step > best_step) AS later_steps,
       last(value ORDER BY step, "timestamp" NULLS FIRST, value)
           FILTER (key = 'train_loss' AND step <= best_step) AS train_loss
FROM best JOIN points USING (run_id)
GROUP BY ALL
