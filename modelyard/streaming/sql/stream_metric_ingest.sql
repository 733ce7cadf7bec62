-- Each run's distinct points that are stored or quarantined.
SELECT run_id, count(*) FILTER (fit) AS "stored", count(*) FILTER (NOT fit) AS quarantined,
       count(DISTINCT key) FILTER (fit) AS metrics, epoch_ms(max("timestamp") FILTER (fit)) AS last_logged_at
FROM (SELECT DISTINCT *, run_id IN (SELECT run_id FROM experiment_runs) AND key <> '' AND value IS NOT NULL AS fit
      FROM metric_points)
GROUP BY ALL
