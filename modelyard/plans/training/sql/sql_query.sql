-- Web visits since April by membership tier.
SELECT membership_tier, count(*) AS visits, count(DISTINCT customer_id) AS customers,
       count(*) FILTER (repurchased = 1) AS repurchases, max(observed_at) AS last_visit
FROM observations JOIN customer_features USING (customer_id)
WHERE observed_at >= TIMESTAMP '2025-04-01' AND channel = 'web' AND membership_tier IS NOT NULL
GROUP BY ALL
