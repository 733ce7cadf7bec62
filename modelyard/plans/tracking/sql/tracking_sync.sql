-- What becomes of each call on an experiment, a run or a parameter, given the calls before it.
WITH calls AS (
    SELECT DISTINCT request_id, action, nullif(experiment_name, '') AS experiment, run_id, nullif(param_key, '') AS key
    FROM write_requests WHERE action IN ('create_experiment', 'delete_experiment', 'create_run', 'update_run', 'log_param')
),
named AS (
    SELECT *, EXISTS (FROM experiments WHERE name = c.experiment) OR EXISTS (
        FROM calls b WHERE b.action = 'create_experiment' AND b.experiment = c.experiment AND b.request_id < c.request_id) AS is_taken
    FROM calls c
),
alive AS (
    SELECT *, is_taken AND NOT EXISTS (FROM experiments WHERE name = c.experiment AND lifecycle_stage = 'deleted') AND NOT EXISTS (
        FROM named b WHERE b.action = 'delete_experiment' AND b.is_taken AND b.experiment = c.experiment AND b.request_id < c.request_id) AS is_live
    FROM named c
),
located AS (
    SELECT *, EXISTS (FROM experiment_runs r WHERE r.run_id = c.run_id) OR EXISTS (
        FROM alive b WHERE b.action = 'create_run' AND b.is_live AND b.run_id = c.run_id AND b.request_id < c.request_id) AS has_run
    FROM alive c
),
keyed AS (
    SELECT *, EXISTS (FROM experiment_runs r WHERE r.run_id = c.run_id AND list_contains([p.key FOR p IN data.params], c.key)) OR EXISTS (
        FROM located b WHERE b.action = 'log_param' AND b.has_run AND b.run_id = c.run_id AND b.key = c.key AND b.request_id < c.request_id) AS has_key
    FROM located c
)
SELECT request_id, action, CASE action
    WHEN 'create_experiment' THEN CASE WHEN experiment IS NULL THEN 'incomplete' WHEN is_taken THEN 'exists' ELSE 'applied' END
    WHEN 'delete_experiment' THEN CASE WHEN experiment IS NULL THEN 'incomplete' WHEN is_live THEN 'applied' ELSE 'not_found' END
    WHEN 'create_run' THEN CASE WHEN experiment IS NULL OR run_id IS NULL THEN 'incomplete' WHEN NOT is_live THEN 'not_found'
                                WHEN has_run THEN 'exists' ELSE 'applied' END
    WHEN 'update_run' THEN CASE WHEN run_id IS NULL THEN 'incomplete' WHEN has_run THEN 'applied' ELSE 'not_found' END
    ELSE CASE WHEN run_id IS NULL OR key IS NULL THEN 'incomplete' WHEN NOT has_run THEN 'not_found'
              WHEN has_key THEN 'exists' ELSE 'applied' END
    END AS outcome
FROM keyed
