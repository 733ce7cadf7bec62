-- One flat row per run, with the lengths of its lists.
SELECT DISTINCT run_id, experiment_id, info.run_name, nullif(info.status, '') AS status,
       epoch_ms(info.start_time) AS start_time, epoch_ms(nullif(info.end_time, 0)) AS end_time,
       coalesce(len(data.metrics), 0) AS metric_rows, coalesce(len(data.params), 0) AS param_rows,
       coalesce(len(data.tags), 0) AS tag_rows
FROM experiment_runs
