-- The ten models of each live experiment with the lowest test error.
SELECT name AS experiment_name,
       (row_number() OVER (PARTITION BY experiment_id ORDER BY test_rmse, model_id))::INTEGER AS place,
       model_id, info.name AS model_name, info.user_id,
       epoch_ms(nullif(info.creation_timestamp, 0)) AS creation_timestamp, test_rmse
FROM (SELECT *, [m.value FOR m IN info.metrics IF m.key = 'rmse' AND m.dataset_name = 'test'][-1] AS test_rmse
      FROM logged_models)
JOIN experiments USING (experiment_id)
WHERE isfinite(test_rmse) AND lifecycle_stage <> 'deleted'
QUALIFY place <= 10
