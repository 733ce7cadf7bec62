-- The files that runs used from the notebooks folder of each project's repository.
WITH listing AS (
    SELECT DISTINCT [t.value FOR t IN data.tags IF t.key = 'repository'][-1] AS repository,
           string_split([t.value FOR t IN data.tags IF t.key = 'source_path'][-1], '/') AS path
    FROM experiment_runs
),
hosted AS (
    SELECT *, string_split(rtrim(git_url, '/'), '/') AS segments FROM projects
    WHERE starts_with(git_url, 'https://git.example.com/')
)
SELECT id AS project_id, path[2] AS file_name, segments[4] AS "owner", segments[5] AS repo,
       path[2] = training_notebook AS is_training_notebook
FROM hosted JOIN listing ON repository = segments[4] || '/' || segments[5]
WHERE len(path) = 2 AND path[1] = 'notebooks' AND path[2] <> ''
