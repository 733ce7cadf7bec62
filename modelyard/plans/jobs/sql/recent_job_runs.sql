-- The ten runs of each job that started last.
WITH runs AS (FROM job_runs QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY fetched_at DESC) = 1)
SELECT job_id,
       (row_number() OVER (PARTITION BY job_id ORDER BY runs.start_time DESC NULLS LAST, run_id DESC))::INTEGER AS recency,
       run_id, run_name, state.life_cycle_state, state.result_state,
       epoch_ms(nullif(start_time, 0)) AS start_time, epoch_ms(nullif(end_time, 0)) AS end_time,
       (nullif(end_time, 0) - nullif(start_time, 0)) / 1000 AS duration
FROM runs QUALIFY recency <= 10
