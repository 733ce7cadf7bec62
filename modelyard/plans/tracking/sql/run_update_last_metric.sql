WITH updates AS (SELECT DISTINCT request_id, run_id, requested_at, status FROM write_requests WHERE action = 'update_run')
SELECT updates.*, key, value, step, epoch_ms(timestamp) AS logged_at
FROM updates
LEFT JOIN metric_points points ON points.run_id = updates.run_id AND timestamp::HUGEINT * 1000 <= epoch_us(requested_at)
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY timestamp DESC, step DESC, key DESC, value DESC) = 1
