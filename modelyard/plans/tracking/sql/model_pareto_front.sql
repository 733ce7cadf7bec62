WITH competing AS (
    SELECT model_id, experiment_id, info.name AS model_name,
        [m.value FOR m IN info.metrics IF m.dataset_name = 'test' AND m.key = 'rmse'][-1] AS test_rmse,
        [m.value FOR m IN info.metrics IF m.dataset_name = 'test' AND m.key = 'mae'][-1] AS test_mae,
        [m.value FOR m IN info.metrics IF m.dataset_name = 'test' AND m.key = 'r2_score'][-1] AS test_r2_score
    FROM logged_models
    WHERE isfinite(test_rmse) AND isfinite(test_mae) AND isfinite(test_r2_score)
), defeats AS (
    SELECT own.model_id, own.experiment_id = other.experiment_id AS at_home
    FROM competing own, competing other
    WHERE other.test_rmse <= own.test_rmse AND other.test_mae <= own.test_mae AND other.test_r2_score >= own.test_r2_score
        AND (other.test_rmse < own.test_rmse OR other.test_mae < own.test_mae OR other.test_r2_score > own.test_r2_score)
)
SELECT *, model_id NOT IN (SELECT model_id FROM defeats) AS unbeaten_overall
FROM competing
WHERE model_id NOT IN (SELECT model_id FROM defeats WHERE at_home)
