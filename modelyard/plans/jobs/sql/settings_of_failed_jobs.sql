-- The jobs that have had a failed run, with their settings as JSON that also spells out nulls.
SELECT job_id, settings.name AS job_name, epoch_ms(nullif(created_time, 0)) AS created_time,
       creator_user_name, to_json(settings) AS settings
FROM jobs WHERE job_id IN (SELECT job_id FROM job_runs WHERE state.result_state = 'FAILED')
