-- A readable header for every metric and parameter column, titled one character at a time.
WITH names AS (
    SELECT DISTINCT unnest(list_concat([coalesce(nullif(m.dataset_name, '') || '_', '') || m.key FOR m IN info.metrics],
                                       ['param_' || p.key FOR p IN info.parameters])) AS column_name
    FROM logged_models
),
parts AS (
    SELECT column_name, regexp_extract(column_name, '^(param|(?i:train|validation|val|test|eval|evaluation))_') AS prefix,
           replace(column_name[len(prefix) + 1:], '_', ' ') AS rest
    FROM names WHERE column_name IS NOT NULL
)
SELECT column_name,
       concat(if(prefix = 'param_', 'Param: ', replace(upper(prefix), '_', ': ')), array_to_string(
           [if(regexp_matches(rest[i - 1], '\pL'), lower(rest[i]), upper(rest[i])) FOR i IN generate_series(1, len(rest))],
           '')) AS label
FROM parts
