-- One flat row per model, with the lengths of its lists.
SELECT model_id, experiment_id, info.name AS model_name,
       epoch_ms(nullif(info.creation_timestamp, 0)) AS creation_timestamp,
       epoch_ms(nullif(info.last_updated_timestamp, 0)) AS last_updated_timestamp,
       info.user_id, coalesce(info.description, '') AS description,
       coalesce(len(info.metrics), 0) AS metric_rows, coalesce(len(info.parameters), 0) AS param_rows,
       coalesce(len(list_distinct([m.dataset_name FOR m IN info.metrics IF m.dataset_name <> ''])), 0) AS datasets
FROM logged_models
