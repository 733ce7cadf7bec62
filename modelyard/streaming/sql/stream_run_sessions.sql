-- Each run's periods of logging without a pause of more than 30 minutes.
WITH marked AS (
    SELECT *, "timestamp" - lag("timestamp") OVER (PARTITION BY run_id ORDER BY "timestamp") > 1800000 AS after_pause
    FROM metric_points WHERE "timestamp" IS NOT NULL
),
numbered AS (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY run_id ORDER BY "timestamp") AS pauses FROM marked)
SELECT run_id, epoch_ms(min("timestamp")) AS first_at, epoch_ms(max("timestamp")) AS last_at, count(*) AS points,
       max(step) AS last_step
FROM numbered GROUP BY run_id, pauses
