-- Families of runs, found by descending from their roots.
WITH RECURSIVE runs AS (
    SELECT DISTINCT run_id, [t.value FOR t IN data.tags IF t.key = 'parent_run_id'][-1] AS parent FROM experiment_runs
),
families AS (
    SELECT run_id, run_id AS root_run_id, 0 AS depth FROM runs
    WHERE parent IS NULL OR parent NOT IN (SELECT run_id FROM runs)
    UNION ALL
    SELECT r.run_id, root_run_id, depth + 1 FROM families f JOIN runs r ON r.parent = f.run_id
)
SELECT run_id, root_run_id, depth, nullif(count(root_run_id) OVER (PARTITION BY root_run_id), 0) AS family_size
FROM runs LEFT JOIN families USING (run_id)
