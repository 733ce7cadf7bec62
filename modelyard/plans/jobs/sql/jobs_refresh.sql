-- One flat row per job.
SELECT job_id, coalesce(nullif(settings.name, ''), 'Unnamed Job') AS job_name,
       epoch_ms(nullif(created_time, 0)) AS created_time, creator_user_name,
       settings.run_as.user_name AS run_as_user_name, settings.max_concurrent_runs, settings.timeout_seconds,
       settings.schedule.quartz_cron_expression AS schedule,
       settings.email_notifications IS NOT NULL AS email_notifications,
       settings.webhook_notifications IS NOT NULL AS webhook_notifications,
       coalesce(settings.continuous.enabled, false) AS continuous,
       nullif(to_json(map_from_entries(list_sort(map_entries(settings.tags))))::VARCHAR, '{}') AS tags
FROM jobs
