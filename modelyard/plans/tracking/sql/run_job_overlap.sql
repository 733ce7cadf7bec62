WITH polled AS (
    SELECT * FROM job_runs QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY fetched_at DESC) = 1
), scheduled AS (
    SELECT *, start_time AS since,
        least(
            coalesce(nullif(end_time, 0), CASE WHEN state.life_cycle_state = 'RUNNING' THEN cut_off ELSE 0 END), cut_off
        ) AS till
    FROM polled, (SELECT epoch_ms(TIMESTAMP '2025-07-01') AS cut_off)
    WHERE since > 0 AND till > since
), runs AS (
    SELECT DISTINCT ON (run_id) *, info.start_time AS since,
        least(
            coalesce(nullif(info.end_time, 0), CASE WHEN info.status = 'RUNNING' THEN cut_off ELSE 0 END), cut_off
        ) AS till
    FROM experiment_runs, (SELECT epoch_ms(TIMESTAMP '2025-07-01') AS cut_off)
    WHERE since > 0 AND till > since
)
SELECT runs.run_id, experiment_id, (runs.till - runs.since) / 1000 AS active_seconds,
    count(scheduled.run_id) AS job_runs,
    coalesce(
        sum(least(runs.till, scheduled.till) - greatest(runs.since, scheduled.since))
        FILTER (scheduled.run_id IS NOT NULL), 0
    ) / 1000 AS overlap_seconds,
    count(*) FILTER (state.result_state IN ('FAILED', 'TIMEDOUT')) AS failed_job_runs
FROM runs LEFT JOIN scheduled ON scheduled.since < runs.till AND runs.since < scheduled.till
GROUP BY runs.run_id, experiment_id, runs.since, runs.till
