-- The latest poll of each job run, flattened.
SELECT run_id, job_id, run_name, state.life_cycle_state, state.result_state,
       epoch_ms(nullif(start_time, 0)) AS start_time, epoch_ms(nullif(end_time, 0)) AS end_time,
       (nullif(end_time, 0) - nullif(start_time, 0)) / 1000 AS duration, fetched_at
FROM job_runs QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY fetched_at DESC) = 1
