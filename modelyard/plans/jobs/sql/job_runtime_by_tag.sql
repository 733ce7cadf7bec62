-- Monthly run time under each job tag.
WITH runs AS (FROM job_runs QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY fetched_at DESC) = 1),
tags AS (SELECT job_id, unnest(map_entries(settings.tags), recursive := true) FROM jobs)
SELECT coalesce(key, '') AS tag_key, coalesce(value, '') AS tag_value, strftime(epoch_ms(start_time), '%Y-%m') AS "month",
       count(DISTINCT job_id) AS jobs, count(*) AS runs, sum(end_time - start_time) / 1000 AS total_seconds
FROM runs JOIN jobs USING (job_id) LEFT JOIN tags USING (job_id)
WHERE start_time > 0 AND end_time >= start_time
GROUP BY ALL
