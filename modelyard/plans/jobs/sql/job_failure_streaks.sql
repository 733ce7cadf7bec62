-- Stretches of two or more failures; a stretch is the runs up to and including the next success.
WITH runs AS (FROM job_runs QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY fetched_at DESC) = 1),
decided AS (
    SELECT *, state.result_state <> 'SUCCESS' AS failed,
           count(*) FILTER (state.result_state = 'SUCCESS')
               OVER (PARTITION BY job_id ORDER BY start_time DESC, run_id DESC) AS stretch
    FROM runs WHERE start_time > 0 AND state.result_state IN ('SUCCESS', 'FAILED', 'TIMEDOUT')
)
SELECT job_id, first(run_id ORDER BY start_time, run_id) AS first_run_id, count(*) FILTER (failed) AS failures,
       epoch_ms(min(start_time)) AS first_start, epoch_ms(max(start_time) FILTER (failed)) AS last_start,
       epoch_ms(max(start_time) FILTER (NOT failed)) AS recovered_at
FROM decided GROUP BY job_id, stretch HAVING failures >= 2
