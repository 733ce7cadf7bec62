-- The columns and sizes of two pairs of tables.
WITH described AS (
    SELECT 'observations' AS name, (SELECT count(*) FROM observations) AS size, * FROM (DESCRIBE observations)
    UNION ALL SELECT 'customer_features', (SELECT count(*) FROM customer_features), * FROM (DESCRIBE customer_features)
    UNION ALL SELECT 'experiment_runs', (SELECT count(*) FROM experiment_runs), * FROM (DESCRIBE experiment_runs)
    UNION ALL SELECT 'job_runs', (SELECT count(*) FROM job_runs), * FROM (DESCRIBE job_runs)
),
typed AS (
    SELECT *, CASE WHEN column_type LIKE '%[]' THEN 'array' WHEN column_type LIKE 'STRUCT%' THEN 'struct'
                   WHEN column_type = 'VARCHAR' THEN 'string' WHEN column_type = 'INTEGER' THEN 'int'
                   WHEN column_type = 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type) END AS kind
    FROM described
),
paired AS (
    SELECT left_table, right_table, column_name,
           max(kind) FILTER (name = left_table) AS left_type, max(kind) FILTER (name = right_table) AS right_type,
           max(size) FILTER (name = left_table) AS left_size, max(size) FILTER (name = right_table) AS right_size
    FROM (VALUES ('observations', 'customer_features'), ('experiment_runs', 'job_runs')) pairs(left_table, right_table)
    JOIN typed ON name IN (left_table, right_table)
    GROUP BY ALL
)
SELECT left_table, right_table, column_name, left_type, right_type, (left_type || right_type) IS NOT NULL AS shared,
       coalesce(left_type = right_type, false) AS same_type,
       max(left_size) OVER pair AS left_rows, max(right_size) OVER pair AS right_rows,
       (count(left_type) OVER pair)::INTEGER AS left_columns, (count(right_type) OVER pair)::INTEGER AS right_columns,
       (count(left_type || right_type) OVER pair)::INTEGER AS shared_columns
FROM paired WINDOW pair AS (PARTITION BY left_table, right_table)
