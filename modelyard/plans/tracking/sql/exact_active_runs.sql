-- Points and distinct runs per day, per month and overall.
SELECT grain, period, count(*), count(DISTINCT run_id)
FROM (SELECT run_id, strftime(epoch_ms("timestamp"), '%Y-%m-%d') AS date,
             unnest(['day', 'month', 'all']) AS grain, unnest([date, date[:7], 'all']) AS period
      FROM metric_points WHERE "timestamp" IS NOT NULL)
GROUP BY ALL
