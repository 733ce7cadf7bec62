-- Every model's errors across datasets, and two of its parameters.
SELECT model_id, experiment_id, info.name AS model_name,
       [m.value FOR m IN info.metrics IF m.key = 'r2_score' AND m.dataset_name = 'test'][-1] AS test_r2_score,
       [m.value FOR m IN info.metrics IF m.key = 'rmse' AND m.dataset_name = 'test'][-1] AS test_rmse,
       [m.value FOR m IN info.metrics IF m.key = 'rmse' AND m.dataset_name = 'train'][-1] AS train_rmse,
       [m.value FOR m IN info.metrics IF m.key = 'rmse' AND m.dataset_name = 'val'][-1] AS val_rmse,
       [m.value FOR m IN info.metrics IF m.key = 'rmse' AND coalesce(m.dataset_name, '') = ''][-1] AS rmse,
       [p.value FOR p IN info.parameters IF p.key = 'alpha'][-1] AS param_alpha,
       [p.value FOR p IN info.parameters IF p.key = 'max_depth'][-1] AS param_max_depth,
       if(isfinite(test_rmse) AND isfinite(train_rmse), test_rmse - train_rmse, NULL) AS rmse_gap
FROM logged_models
