-- The validation loss of finished runs by parameter value.
WITH last_values AS (
    FROM (SELECT run_id, experiment_id, [m.value FOR m IN data.metrics IF m.key = 'val_loss'][-1] AS val_loss,
                 generate_subscripts(data.params, 1) AS place, unnest(data.params, recursive := true)
          FROM experiment_runs WHERE info.status = 'FINISHED')
    QUALIFY row_number() OVER (PARTITION BY run_id, key ORDER BY place DESC) = 1
)
SELECT experiment_id, key AS param_key, value AS param_value, count(*) AS runs,
       min(val_loss) AS min_val_loss, max(val_loss) AS max_val_loss, avg(val_loss) AS mean_val_loss,
       count(*) OVER (PARTITION BY experiment_id, key) AS values_tried
FROM last_values WHERE isfinite(val_loss) AND key IS NOT NULL AND value IS NOT NULL
GROUP BY experiment_id, key, value
