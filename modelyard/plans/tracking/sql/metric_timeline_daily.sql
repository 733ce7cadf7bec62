-- Each experiment's finite metric values by the day their runs started.
WITH last_values AS (
    FROM (SELECT *, generate_subscripts(data.metrics, 1) AS place, unnest(data.metrics, recursive := true)
          FROM experiment_runs)
    QUALIFY row_number() OVER (PARTITION BY run_id, key ORDER BY place DESC) = 1
),
daily AS (
    SELECT experiment_id, key AS metric_name, epoch_ms(info.start_time)::DATE AS "day", count(*) AS runs,
           min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
    FROM last_values WHERE key IS NOT NULL AND isfinite(value) AND info.start_time IS NOT NULL GROUP BY ALL
)
SELECT *, min(min_value) OVER so_far AS lowest_so_far, max(max_value) OVER so_far AS highest_so_far
FROM daily WINDOW so_far AS (PARTITION BY experiment_id, metric_name ORDER BY "day")
