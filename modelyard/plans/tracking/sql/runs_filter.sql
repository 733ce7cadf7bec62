-- Finished runs from February to May with a low validation loss and a usual learning rate.
SELECT DISTINCT run_id, experiment_id, info.run_name, epoch_ms(info.start_time) AS start_time,
       [m.value FOR m IN data.metrics IF m.key = 'val_loss'][-1] AS val_loss,
       [p.value FOR p IN data.params IF p.key = 'learning_rate'][-1] AS learning_rate
FROM experiment_runs
WHERE info.status = 'FINISHED' AND start_time >= TIMESTAMP '2025-02-01' AND start_time < TIMESTAMP '2025-06-01'
  AND coalesce(info.run_name, '') NOT ILIKE '%baseline%' AND val_loss < 0.6 AND learning_rate IN ('0.003', '0.01', '0.03')
