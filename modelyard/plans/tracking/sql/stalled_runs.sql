-- How long each running run had been silent on 1 July 2025.
WITH seen AS (
    SELECT run_id, experiment_id, max(greatest(nullif(info.start_time, 0), nullif("timestamp", 0))) AS millis
    FROM experiment_runs LEFT JOIN metric_points USING (run_id) WHERE info.status = 'RUNNING' GROUP BY ALL
)
SELECT run_id, experiment_id, epoch_ms(millis) AS last_seen,
       (epoch_ms(TIMESTAMP '2025-07-01') - millis) / 1000 AS silent_seconds,
       coalesce(silent_seconds > 86400, true) AS stalled
FROM seen
