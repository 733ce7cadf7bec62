-- The thousand runs with the lowest validation loss.
SELECT (row_number() OVER (ORDER BY val_loss, run_id))::INTEGER AS place, *
FROM (SELECT DISTINCT run_id, experiment_id, info.run_name,
             [m.value FOR m IN data.metrics IF m.key = 'val_loss'][-1] AS val_loss FROM experiment_runs)
WHERE NOT isnan(val_loss) QUALIFY place <= 1000
