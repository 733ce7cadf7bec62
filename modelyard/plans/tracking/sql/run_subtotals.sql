WITH runs AS (
    SELECT DISTINCT run_id, experiment_id, info.status,
        CASE WHEN info.start_time > 0 AND info.start_time < epoch_ms(TIMESTAMP '10000-01-01')
            THEN strftime(epoch_ms(info.start_time), '%Y-%m') END AS month,
        CASE WHEN info.start_time > 0 AND info.end_time >= info.start_time
            THEN info.end_time - info.start_time END AS millis
    FROM experiment_runs
), flags AS (SELECT unnest([true, false]) AS flag)
SELECT e.flag AS by_experiment, s.flag AS by_status, m.flag AS by_month,
    CASE WHEN e.flag THEN experiment_id END AS experiment_id,
    CASE WHEN s.flag THEN status END AS status,
    CASE WHEN m.flag THEN month END AS month,
    count(*) AS runs, count(millis) AS timed_runs, coalesce(sum(millis), 0) / 1000 AS total_seconds
FROM runs, flags e, flags s, flags m
GROUP BY 1, 2, 3, 4, 5, 6
