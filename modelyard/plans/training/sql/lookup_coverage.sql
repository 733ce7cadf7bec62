-- What the observations of each month get for each customer feature.
WITH looked_up AS (
    SELECT coalesce(strftime(observed_at, '%Y-%m'), 'unknown') AS month, o.customer_id AS asked, f.customer_id AS found,
           unnest(['membership_tier', 'age', 'page_views_count_30days']) AS feature,
           unnest([membership_tier IS NOT NULL, age IS NOT NULL, page_views_count_30days IS NOT NULL]) AS has_value
    FROM observations o LEFT JOIN customer_features f ON f.customer_id = o.customer_id
)
SELECT feature, month, count(*) AS spine_rows, count(*) - count(asked) AS null_key,
       count(asked) - count(found) AS key_missing, count(found) FILTER (NOT has_value) AS found_null,
       count(*) FILTER (has_value) AS found_value,
       count(*) FILTER (found IS NULL AND feature <> 'page_views_count_30days') AS defaulted
FROM looked_up GROUP BY ALL
