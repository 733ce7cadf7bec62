-- The runs of live experiments with four metrics and three parameters.
SELECT DISTINCT run_id, name AS experiment_name, info.run_name,
       [m.value FOR m IN data.metrics IF m.key = 'rmse'][-1] AS metric_rmse,
       [m.value FOR m IN data.metrics IF m.key = 'r2_score'][-1] AS metric_r2_score,
       [m.value FOR m IN data.metrics IF m.key = 'val_loss'][-1] AS metric_val_loss,
       [m.value FOR m IN data.metrics IF m.key = 'accuracy'][-1] AS metric_accuracy,
       [p.value FOR p IN data.params IF p.key = 'learning_rate'][-1] AS param_learning_rate,
       [p.value FOR p IN data.params IF p.key = 'max_depth'][-1] AS param_max_depth,
       [p.value FOR p IN data.params IF p.key = 'optimizer'][-1] AS param_optimizer
FROM experiment_runs JOIN experiments USING (experiment_id) WHERE lifecycle_stage <> 'deleted'
