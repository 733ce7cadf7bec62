-- Models created since March that explain at least half the variance of their test data.
WITH claims AS (
    SELECT *, [{'strength': len(coalesce(m.dataset_name, '')), 'value': m.value} FOR m IN info.metrics
               IF coalesce(nullif(m.dataset_name, '') || '_', '') || m.key = 'test_r2_score'] AS named
    FROM logged_models
)
SELECT model_id, experiment_id, info.name AS model_name, epoch_ms(info.creation_timestamp) AS creation_timestamp,
       [m.value FOR m IN named IF m.strength = strongest][-1] AS test_r2_score
FROM (SELECT *, max(list_max([m.strength FOR m IN named])) OVER (PARTITION BY experiment_id) AS strongest FROM claims)
WHERE creation_timestamp >= TIMESTAMP '2025-03-01' AND test_r2_score >= 0.5 AND NOT isnan(test_r2_score)
