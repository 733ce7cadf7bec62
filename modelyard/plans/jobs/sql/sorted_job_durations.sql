-- The durations of each job's successful runs, in order.
SELECT job_id, list_sort(list((end_time - start_time) / 1000))
FROM (FROM job_runs QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY fetched_at DESC) = 1)
WHERE state.result_state = 'SUCCESS' AND start_time > 0 AND end_time >= start_time GROUP BY ALL
