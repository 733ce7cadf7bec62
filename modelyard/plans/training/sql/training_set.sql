-- Every observation with its customer's features, or the defaults if the customer is not found.
SELECT observation_id, o.customer_id, observed_at, repurchased,
       if(f.customer_id IS NULL, 'bronze', membership_tier) AS membership_tier,
       if(f.customer_id IS NULL, 18, age) AS age, page_views_count_30days, f.customer_id IS NOT NULL AS key_found
FROM observations o LEFT JOIN customer_features f ON f.customer_id = o.customer_id
