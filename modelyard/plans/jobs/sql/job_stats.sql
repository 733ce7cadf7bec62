-- How many jobs have each kind of setting.
SELECT count(*) AS total_jobs, count(settings.schedule.quartz_cron_expression) AS scheduled_jobs,
       count(*) FILTER (settings.continuous.enabled) AS continuous_jobs,
       count(settings.email_notifications) AS email_jobs, count(settings.webhook_notifications) AS webhook_jobs
FROM jobs
