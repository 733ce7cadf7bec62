-- Each curve in at most twenty equal ranges of steps.
WITH bucketed AS (
    SELECT *, ((step::HUGEINT - min(step) OVER curve) * 20
               // (max(step::HUGEINT) OVER curve - min(step) OVER curve + 1))::INTEGER AS bucket
    FROM (SELECT DISTINCT * FROM metric_points WHERE step IS NOT NULL AND isfinite(value))
    WINDOW curve AS (PARTITION BY run_id, key)
)
SELECT run_id, key, bucket, count(*) AS points, min(step) AS first_step, max(step) AS last_step,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM bucketed GROUP BY ALL
