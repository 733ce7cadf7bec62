-- Every job, labelled, with the five runs that started last.
WITH runs AS (FROM job_runs QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY fetched_at DESC) = 1),
recent AS (
    SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY start_time DESC NULLS LAST, run_id DESC) AS place
    FROM runs QUALIFY place <= 5
)
SELECT job_id, coalesce(place, 0)::INTEGER AS recency, coalesce(nullif(settings.name, ''), 'Unnamed Job') AS job_name,
       coalesce(nullif(settings.schedule.quartz_cron_expression, ''), 'Manual') AS schedule,
       if(settings.continuous.enabled, 'Yes', 'No') AS continuous,
       if(settings.email_notifications IS NULL, 'No', 'Yes') AS email,
       if(settings.webhook_notifications IS NULL, 'No', 'Yes') AS webhook, run_id,
       if(run_id IS NOT NULL AND state IS NULL, 'UNKNOWN', state.life_cycle_state) AS life_cycle_state,
       if(run_id IS NOT NULL AND state IS NULL, 'UNKNOWN', state.result_state) AS result_state,
       epoch_ms(nullif(start_time, 0)) AS start_time, epoch_ms(nullif(end_time, 0)) AS end_time
FROM jobs LEFT JOIN recent USING (job_id)
