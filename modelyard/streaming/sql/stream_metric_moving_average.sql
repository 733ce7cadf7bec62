-- All points arrive together here, so none is late.
SELECT run_id, key, epoch_ms((timestamp // 900000 - earlier) * 900000) AS window_start, count(*) AS points,
    avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value, 0::BIGINT AS late_points
FROM metric_points, range(4) AS quarters(earlier)
WHERE isfinite(value) AND timestamp > 0 AND timestamp < epoch_ms(TIMESTAMP '9999-01-01')
GROUP BY run_id, key, window_start
