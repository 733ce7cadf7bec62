-- The last value of each run's metrics, unless it is null or NaN.
WITH last_values AS (
    FROM (SELECT *, generate_subscripts(data.metrics, 1) AS place, unnest(data.metrics, recursive := true)
          FROM experiment_runs)
    QUALIFY row_number() OVER (PARTITION BY run_id, key ORDER BY place DESC) = 1
)
SELECT run_id, key AS metric_name, experiment_id, info.run_name, epoch_ms(info.start_time) AS start_time,
       value AS metric_value
FROM last_values WHERE key IS NOT NULL AND NOT isnan(value)
