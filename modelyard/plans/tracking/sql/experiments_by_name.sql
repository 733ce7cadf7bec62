-- The names of live experiments and the names that requests ask for.
SELECT name, experiment_id IS NOT NULL AS found, experiment_id, artifact_location, count(DISTINCT request_id) AS requests
FROM (FROM experiments WHERE lifecycle_stage <> 'deleted')
FULL JOIN (SELECT experiment_name AS name, request_id FROM write_requests WHERE experiment_name IS NOT NULL) USING (name)
GROUP BY ALL
