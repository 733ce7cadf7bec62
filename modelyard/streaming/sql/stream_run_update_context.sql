WITH updates AS (SELECT DISTINCT request_id, run_id, requested_at, status FROM write_requests WHERE action = 'update_run')
SELECT updates.*, count(timestamp) AS points, count(timestamp) FILTER (isfinite(value) IS NOT TRUE) AS broken_points,
    max(step) AS last_step, epoch_ms(max(timestamp)) AS last_logged_at
FROM updates
LEFT JOIN metric_points ON metric_points.run_id = updates.run_id
    AND timestamp::HUGEINT * 1000
        BETWEEN epoch_us(requested_at - INTERVAL 72 HOUR) AND epoch_us(requested_at + INTERVAL 1 HOUR)
GROUP BY ALL
