-- The stored runs that updates and parameter requests name.
SELECT DISTINCT run_id, experiment_id, info.*, data.* FROM experiment_runs
WHERE run_id IN (SELECT run_id FROM write_requests WHERE action IN ('update_run', 'log_param'))
