-- The highest id among projects that are equal in all other fields.
SELECT max(id) AS latest_id, name, description, "catalog", "schema", git_url, training_notebook, count(*) AS copies
FROM projects GROUP BY ALL
