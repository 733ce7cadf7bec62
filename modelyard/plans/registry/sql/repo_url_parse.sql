-- The owner and repository in each project's URL.
SELECT id AS project_id, git_url, starts_with(git_url, 'https://git.example.com/') AND len(segments) >= 5 AS "valid",
       if("valid", segments[4], NULL) AS "owner", if("valid", segments[5], NULL) AS repo
FROM (SELECT *, string_split(rtrim(git_url, '/'), '/') AS segments FROM projects)
