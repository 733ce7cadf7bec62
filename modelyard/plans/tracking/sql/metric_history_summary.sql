-- Size, range and ends of each curve of distinct points.
SELECT run_id, key, count(*) AS points, count(finite) AS finite_points,
       min(finite) AS min_value, max(finite) AS max_value, avg(finite) AS mean_value,
       first(value ORDER BY step NULLS FIRST, "timestamp" NULLS FIRST, value NULLS FIRST) AS first_value,
       last(value ORDER BY step NULLS FIRST, "timestamp" NULLS FIRST, value NULLS FIRST) AS latest_value
FROM (SELECT DISTINCT *, if(isfinite(value), value, NULL) AS finite FROM metric_points)
GROUP BY ALL
