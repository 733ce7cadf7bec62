-- The points of each run and metric that are stored or quarantined.
SELECT run_id, key, count(*) FILTER (fit) AS "stored", count(*) FILTER (NOT fit) AS quarantined,
       count(*) FILTER (fit AND step IS NULL) AS without_step,
       count(*) FILTER (fit AND "timestamp" IS NULL) AS without_timestamp,
       min(step) FILTER (fit) AS first_step, max(step) FILTER (fit) AS last_step,
       epoch_ms(max("timestamp") FILTER (fit)) AS last_logged_at
FROM (SELECT *, run_id IN (SELECT run_id FROM experiment_runs) AND key <> '' AND value IS NOT NULL AS fit
      FROM metric_points)
GROUP BY ALL
