-- The distinct observations that have a time, with their features, and whether they precede June.
SELECT DISTINCT o.*, observed_at < TIMESTAMP '2025-06-01' AS early,
       if(f.customer_id IS NULL, 'bronze', membership_tier) AS membership_tier,
       if(f.customer_id IS NULL, 18, age) AS age, page_views_count_30days
FROM observations o LEFT JOIN customer_features f ON f.customer_id = o.customer_id
WHERE observed_at IS NOT NULL ORDER BY observation_id
