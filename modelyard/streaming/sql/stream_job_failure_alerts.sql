-- One alert per reported failure and notification channel.
WITH channels AS (
    SELECT *, 'email' AS channel FROM jobs WHERE settings.email_notifications IS NOT NULL
    UNION ALL SELECT *, 'webhook' FROM jobs WHERE settings.webhook_notifications IS NOT NULL
)
SELECT DISTINCT run_id, job_id, state.result_state, channel, coalesce(nullif(settings.name, ''), 'Unnamed Job') AS job_name
FROM job_runs JOIN channels USING (job_id) WHERE state.result_state IN ('FAILED', 'TIMEDOUT')
