-- Each job's outcomes and durations.
WITH runs AS (
    SELECT *, (nullif(end_time, 0) - nullif(start_time, 0)) / 1000 AS duration
    FROM job_runs QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY fetched_at DESC) = 1
)
SELECT job_id, count(run_id) AS runs, count(*) FILTER (state.result_state = 'SUCCESS') AS succeeded,
       count(*) FILTER (state.result_state IN ('FAILED', 'TIMEDOUT')) AS failed,
       succeeded / nullif(succeeded + failed, 0) AS success_rate,
       avg(duration) AS mean_duration, max(duration) AS max_duration,
       count(*) FILTER (settings.timeout_seconds > 0 AND duration > settings.timeout_seconds) AS over_timeout
FROM jobs LEFT JOIN runs USING (job_id)
GROUP BY job_id
