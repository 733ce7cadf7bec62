-- The most runs of each job that were active at once.
WITH runs AS (FROM job_runs QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY fetched_at DESC) = 1),
changes AS (
    SELECT job_id, unnest([start_time, end_time]) AS instant, unnest([1, -1]) AS change
    FROM runs WHERE start_time > 0 AND end_time > start_time
),
levels AS (SELECT *, (sum(change) OVER (PARTITION BY job_id ORDER BY instant))::BIGINT AS active FROM changes)
SELECT job_id, count(*) // 2 AS runs, max(active) AS peak,
       epoch_ms(first(instant ORDER BY active DESC, instant)) AS first_peak_at,
       any_value(settings.max_concurrent_runs) AS max_concurrent_runs,
       coalesce(peak > max_concurrent_runs, false) AS over_limit
FROM levels JOIN jobs USING (job_id)
GROUP BY job_id
