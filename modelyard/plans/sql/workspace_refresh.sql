-- Rows kept, left out and repeated in each of the three flat tables.
WITH live AS (SELECT experiment_id FROM experiments WHERE lifecycle_stage <> 'deleted'),
sources AS (
    SELECT 'runs' AS entity, run_id AS id, experiment_id IN (FROM live) AS in_scope FROM experiment_runs
    UNION ALL SELECT 'models', model_id, experiment_id IN (FROM live) FROM logged_models
    UNION ALL SELECT 'jobs', job_id::VARCHAR, true FROM jobs
)
SELECT entity, count(DISTINCT id) FILTER (in_scope) AS total, count(DISTINCT id) FILTER (NOT in_scope) AS out_of_scope,
       count(id) - count(DISTINCT id) AS repeated_rows
FROM (VALUES ('runs'), ('models'), ('jobs')) entities(entity) LEFT JOIN sources USING (entity)
GROUP BY entity
