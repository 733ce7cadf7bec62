-- The columns of the two candidate feature tables, and the wanted features that they lack.
WITH measured AS (
    SELECT 'customer_features' AS table_name, count(*) AS row_count,
           (SELECT count(customer_id) FROM (SELECT customer_id FROM customer_features GROUP BY 1 HAVING count(*) > 1))
               AS repeated_keys,
           ['customer_id', 'membership_tier', 'age', 'page_views_count_30days', 'home_area', 'interests',
            'account_note', 'basket_value'] AS names,
           ['bigint', 'string', 'int', 'bigint', 'string', 'array<string>', 'string'] AS kinds,
           [count(customer_id), count(membership_tier), count(age), count(page_views_count_30days), count(home_area),
            count(interests), count(account_note)] AS filled
    FROM customer_features
    UNION ALL
    SELECT 'observations', count(*),
           (SELECT count(customer_id) FROM (SELECT customer_id FROM observations GROUP BY 1 HAVING count(*) > 1)),
           ['observation_id', 'customer_id', 'observed_at', 'channel', 'basket_value', 'repurchased', 'next_spend',
            'membership_tier', 'age', 'page_views_count_30days'],
           ['bigint', 'bigint', 'timestamp_ntz', 'string', 'double', 'int', 'double'],
           [count(observation_id), count(customer_id), count(observed_at), count(channel), count(basket_value),
            count(repurchased), count(next_spend)]
    FROM observations
)
SELECT table_name, column_name,
       CASE WHEN column_name = 'customer_id' THEN 'key'
            WHEN column_name IN ('membership_tier', 'age', 'page_views_count_30days', 'basket_value') THEN 'wanted'
            ELSE 'other' END AS "role",
       data_type IS NOT NULL AS present, data_type, row_count - not_null AS null_count, row_count, repeated_keys,
       present AND column_name <> 'customer_id' AND repeated_keys = 0 AS usable
FROM (SELECT *, unnest(names) AS column_name, unnest(kinds) AS data_type, unnest(filled) AS not_null FROM measured)
