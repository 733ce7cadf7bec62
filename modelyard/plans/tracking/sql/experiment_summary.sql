-- Each live experiment's runs by status.
SELECT experiment_id, name AS experiment_name, count(run_id) AS total_runs,
       count(*) FILTER (info.status = 'FINISHED') AS completed_runs,
       count(*) FILTER (info.status = 'FAILED') AS failed_runs,
       count(*) FILTER (info.status = 'RUNNING') AS running_runs,
       epoch_ms(min(info.start_time)) AS first_start, epoch_ms(max(info.start_time)) AS last_start
FROM experiments LEFT JOIN (SELECT DISTINCT * FROM experiment_runs) USING (experiment_id)
WHERE lifecycle_stage <> 'deleted' GROUP BY ALL
