-- Each run's start and end as display text.
SELECT DISTINCT run_id, coalesce(strftime(epoch_ms(info.start_time), '%Y-%m-%d %H:%M:%S'), 'N/A') AS started,
       coalesce(strftime(epoch_ms(info.end_time), '%Y-%m-%d %H:%M:%S'), 'N/A') AS ended
FROM experiment_runs
