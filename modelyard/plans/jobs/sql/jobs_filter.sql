-- Scheduled jobs that notify nobody.
SELECT job_id, coalesce(nullif(settings.name, ''), 'Unnamed Job') AS job_name, creator_user_name,
       settings.schedule.quartz_cron_expression AS schedule
FROM jobs WHERE schedule <> '' AND settings.email_notifications IS NULL AND settings.webhook_notifications IS NULL
