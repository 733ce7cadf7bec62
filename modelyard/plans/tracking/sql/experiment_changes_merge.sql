-- The experiments after creations and deletions; new ids count on from the highest numeric one.
WITH created AS (
    FROM write_requests
    WHERE action = 'create_experiment' AND experiment_name <> '' AND experiment_name NOT IN (SELECT name FROM experiments)
    QUALIFY row_number() OVER (PARTITION BY experiment_name ORDER BY request_id) = 1
),
known AS (
    SELECT name, experiment_id, artifact_location, lifecycle_stage, NULL::BIGINT AS created_by FROM experiments
    UNION ALL
    SELECT experiment_name,
           ((SELECT greatest(max(try_cast(experiment_id AS BIGINT)), 0) FROM experiments)
               + row_number() OVER (ORDER BY request_id))::VARCHAR,
           artifact_location, 'active', request_id
    FROM created
)
SELECT * REPLACE (
    if(EXISTS (FROM write_requests r WHERE action = 'delete_experiment' AND experiment_name = k.name AND k.name <> ''
                   AND (created_by IS NULL OR request_id > created_by)), 'deleted', lifecycle_stage) AS lifecycle_stage)
FROM known k
